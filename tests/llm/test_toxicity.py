import os
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
from measure import held_out_figures

from parcelbook.llm.jobs import toxicity_scores
from parcelbook.llm.labelled import logistic_fit
from parcelbook.llm.toxicity import score, train


def rows(rng, n):
    """Made-up texts; one in four holds a made-up insult among ordinary words."""
    out = []
    for i in range(n):
        text = [rng.choice("the a of in tree lamp river goes by quiet night".split()) for _ in range(rng.choice([5, 30, 200]))]
        bad = i % 4 == 0
        for _ in range(len(text) // 15 + 1 if bad else 0):
            text[rng.randrange(len(text))] = rng.choice(["Zorgface", "blurgh!"])
        out.append((i, " ".join(text), int(bad)))
    return out


def test_unseen_documents_are_told_apart(spark, documents):
    rng = random.Random(5)
    data = rows(rng, 800)
    docs = documents([(i, t) for i, t, _ in data[:600]] + [(5000, None), (5001, "")]).withColumnRenamed("lang", "label")
    labels = spark.createDataFrame([(i, y) for i, _, y in data[:600]] + [(None, 1), (3, None), (4, 0)], "doc_id long, label int")
    model = train(docs, labels)
    test = documents([(i, t) for i, t, _ in data[600:]] + [(9000, None), (9001, " .. "), (9002, "new words only")])
    got = {r.doc_id: r.score for r in score(test, model).collect()}
    right = sum((got[i] >= 0.5) == bool(y) for i, _, y in data[600:])
    assert right >= 195 and len(got) == 203
    assert got[9000] == got[9001] < 0.5 and all(0 <= x <= 1 for x in got.values())
    assert np.array_equal(model.evidence(pa.array([], pa.string())), [])


def test_texts_made_up_of_insults_are_toxic(spark, documents):
    data = rows(random.Random(6), 800)
    model = train(documents([(i, t) for i, t, _ in data]), spark.createDataFrame([(i, y) for i, _, y in data], "doc_id long, label int"))
    # made-up insults, alone, repeated, and in most of a text
    texts = ["Zorgface", "blurgh! " * 40, "the Zorgface blurgh!", "Zorgface blurgh! Zorgface of blurgh!"]
    got = {r.doc_id: r.score for r in score(documents([*enumerate(texts), (10, "lamp"), (11, "the " * 40)]), model).collect()}
    assert min(got[i] for i in range(4)) > 0.5 > max(got[10], got[11])


def test_a_rare_insult_counts_in_a_large_corpus(spark, documents):
    rng = random.Random(7)
    # every second text is labelled toxic; 30 of these hold a made-up insult once
    data = [(i, " ".join(rng.choices("the a of in tree lamp river goes by quiet night".split(), k=4000)) + " Zorgface" * (i % 2 and i < 60)) for i in range(400)]
    model = train(documents(data), spark.createDataFrame([(i, i % 2) for i, _ in data], "doc_id long, label int"))
    insult, unknown = replace(model, low=-np.inf, high=np.inf).evidence(pa.array(["Zorgface", "unknown"]))
    assert insult > unknown + 1


def test_without_labels_nothing_is_toxic(spark, documents):
    model = train(documents([(1, "a b")]), spark.createDataFrame([], "doc_id long, label int"))
    assert score(documents([(1, "a b"), (2, None)]), model).where("score > 0.5").count() == 0
    assert score(documents([]), model).count() == 0


def test_logistic_fit_follows_the_weights():
    slope, offset = logistic_fit(np.array([0.0, 0.0, 1.0, 1.0]), np.array([0, 1, 0, 1.0]), np.array([3.0, 1, 1, 3]))
    assert abs(offset + np.log(3)) < 0.01 and abs(slope - 2 * np.log(3)) < 0.02


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    precision, recall, area = held_out_figures(toxicity_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    assert precision > 0.5 and recall > 0.3 and area > 0.85
