import itertools
import os
import random

import numpy as np
import pyarrow as pa
from measure import held_out_figures

from parcelbook.llm.jobs import quality_scores
from parcelbook.llm.line_quality import Chain, line_features, score, train


def test_marginals_match_every_labelling():
    rng = np.random.default_rng(8)
    chain = Chain(rng.normal(size=3), rng.normal(size=(2, 2)))
    features, first = rng.normal(size=(9, 3)), np.array([0, 4, 4, 5, 9])
    got, changes = chain.good(features, first)
    want, pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in itertools.pairwise(first):
        every = list(itertools.product((0, 1), repeat=b - a)) if b > a else []
        weight = [np.exp(sum(features[a + i] @ chain.weights * y for i, y in enumerate(ys)) + sum(chain.change[y] for y in itertools.pairwise(ys))) for ys in every]
        for ys, w in zip(every, weight, strict=True):
            want[a:b] += np.array(ys) * w / sum(weight)
            for y in itertools.pairwise(ys):
                pairs[y] += w / sum(weight)
    assert np.allclose(got, want) and np.allclose(changes, pairs)


def test_features_see_neighbours_within_a_text():
    features, length, first = line_features(pa.array(["ab cd\nab cd\n\n!!", "", "x"]))
    own = features.shape[1] // 3
    assert first.tolist() == [0, 3, 3, 4] and length.tolist() == [5, 5, 2, 1]
    assert np.array_equal(features[1, own : 2 * own], features[0, :own]) and not features[3, own:].any() and not features[2, 2 * own :].any()


def test_odd_rows_have_a_score(spark, documents):
    rng = random.Random(9)
    word = lambda: rng.choice("the lamp goes by a quiet river".split())
    # made-up junk: every second text is full of signs
    rows = [(i, "\n".join(" ".join(word() + ("#%!" if i % 2 else "") for _ in range(8)) + "." for _ in range(rng.randrange(1, 9)))) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)] + [(None, 1)], "doc_id long, label int")
    chain = train(documents(rows), labels)
    got = {r.doc_id: r.score for r in score(documents([*rows, (900, None), (901, "\n \n"), (902, "a\n" * 50_000)]), chain).collect()}
    assert all((got[i] > 0.5) == (i % 2 == 0) for i in range(150, 200)) and len(got) == 203
    assert all(0 <= x <= 1 for x in got.values())
    assert score(documents([]), train(documents([]), labels.limit(0))).count() == 0


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    precision, recall, area = held_out_figures(quality_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    assert precision > 0.9 and recall > 0.9 and area > 0.9
