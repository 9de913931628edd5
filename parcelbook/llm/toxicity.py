"""Toxicity of documents by two class-conditional Kneser-Ney language models.

One model is counted on toxic, one on ordinary documents. A document's evidence
is the difference of its log-likelihoods per word, compared with what the
common words of ordinary text among them say, such as articles: these show the
language and subject of a text, but are no insults. Both models interpolate word
pairs, words and, at the bottom, one distribution that they share: how many
different words stand before a word anywhere in the corpus. Rare expressions so
get nearly the same probability from both and carry little weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.labelled import class_weights, labelled_sample, logistic_fit
from parcelbook.llm.stored import stored
from parcelbook.llm.words import mix, slices, words

PER_CLASS = 10_000
LEAST_COUNT = 10
COMMON_SHARE = 1e-4
PADDING = 20
LEAST_PAIRS = 10
DISCOUNT = 0.75
SKETCHES = 4
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters, digits and all bytes of characters beyond ASCII make words.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _ids(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its id (0: not in the vocabulary), its hash, and the number of its text."""
    found = words(texts, BREAKS, LOWER)
    hashes = found.hashes().view(np.int64)
    slot = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[slot] == hashes, slot + 1, 0), hashes, found.text_of


def _pairs(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(previous word << 32) | word for each word; the word before a text's first has id 0."""
    before = np.concatenate(([0], ids[:-1]))
    before[np.flatnonzero(np.diff(text, prepend=-1))] = 0
    return (before << 32) | ids


def _count(vocabulary: np.ndarray | None):
    """Counts per word hash, or per pair of word ids, in texts of either class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            label = batch.column("label").to_numpy(zero_copy_only=False)
            if vocabulary is None:
                found = words(batch.column("text"), BREAKS, LOWER)
                keys, text = found.hashes().view(np.int64), found.text_of
            else:
                ids, _, text = _ids(batch.column("text"), vocabulary)
                keys = _pairs(ids, text)
            distinct, which = np.unique(keys, return_inverse=True)
            toxic = np.bincount(which, label[text], len(distinct)).astype(np.int64)
            total = np.bincount(which, minlength=len(distinct))
            yield pa.record_batch([pa.array(distinct), pa.array(total - toxic), pa.array(toxic)], ["key", "ordinary", "toxic"])

    return run


def _contexts(vocabulary: np.ndarray):
    """Sketches of the words that stand before each word (probabilistic counting by Flajolet and Martin)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, hashes, text = _ids(batch.column("text"), vocabulary)
            inside = np.flatnonzero(np.diff(text, prepend=-1) == 0)
            h = mix(hashes[inside - 1].view(np.uint64))
            rest = h // np.uint64(SKETCHES) | np.uint64(1 << 61)
            zeros = np.log2((rest & (~rest + np.uint64(1))).astype(float)).astype(np.int64)
            codes = np.unique(((ids[inside] * SKETCHES + (h % np.uint64(SKETCHES)).astype(np.int64)) << 6) | zeros)
            keys, first = np.unique(codes >> 6, return_index=True)
            masks = np.bitwise_or.reduceat(np.int64(1) << (codes & 63), first) if len(codes) else codes
            yield pa.record_batch([pa.array(keys), pa.array(masks)], ["key", "mask"])

    return run


@dataclass
class Model:
    """Differences of log-probability (toxic less ordinary), split into terms that add up.

    A pair that is rare in both classes gets `context[previous] + word[word]`;
    `pair` corrects this for the pairs in `pairs`. Words marked in `common` make
    up at least `COMMON_SHARE` of ordinary text. A logistic curve with `slope`
    and `offset` turns evidence per word into a score, after it is held between
    `low` and `high`, so that odd texts with few different words do not bend it.
    """

    vocabulary: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    common: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    low: float = -np.inf
    high: float = np.inf

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Mean difference per different word pair of each text, less that of its common words; 0 without words.

        The common words take out what the language or subject of a text alone
        says; `PADDING` more without evidence keep a few of them from deciding.
        """
        ids, _, text = _ids(texts, self.vocabulary)
        codes = _pairs(ids, text)
        # a pair counts once in a text, so that one word said over and over does not decide
        first = np.unique(mix(codes.view(np.uint64)) ^ mix(text.view(np.uint64) + np.uint64(1)), return_index=True)[1]
        ids, codes, text = ids[first], codes[first], text[first]
        slot = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        value = self.word[ids] + self.context[codes >> 32] + np.where(self.pairs[slot] == codes, self.pair[slot], 0)
        n = np.bincount(text, minlength=len(texts))
        common = self.common[ids]
        reference = np.bincount(text, value * common, len(texts)) / (np.bincount(text, common, len(texts)) + PADDING)
        return np.clip(np.bincount(text, value, len(texts)) / np.maximum(n, 1) - reference, self.low, self.high)


def _even(sizes: dict[str, int | None]) -> dict[str, float]:
    """Factors that bring the sizes of all classes down to that of the smallest."""
    return {c: min(n or 0 for n in sizes.values()) / max(size or 0, 1) for c, size in sizes.items()}


def _model(vocabulary: np.ndarray, counts: DataFrame, before: np.ndarray) -> Model:
    """From rows (pair, ordinary, toxic), and the number of different words before each word."""
    n, classes = len(vocabulary) + 1, ("ordinary", "toxic")
    kinds = {c: F.count(F.when(F.col(c) > 0, 1)) for c in classes}
    # the larger class counts for no more than the smaller one, so that both leave as much to the shared counts
    scale = _even(counts.agg(*(F.sum(c).alias(c) for c in classes)).first().asDict())
    kinds_scale = _even(counts.agg(*(kinds[c].alias(c) for c in classes)).first().asDict())
    of = lambda rows: rows.toPandas().set_index("id").reindex(range(n), fill_value=0).astype(float)
    by_word = of(counts.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("id")).agg(*(kinds[c].alias(c) for c in classes)))
    left = counts.groupBy(F.shiftright("key", 32).alias("id"))
    by_left = of(left.agg(*(F.sum(c).alias(c) for c in classes), *(F.sum(F.least(F.col(c) * scale[c], F.lit(DISCOUNT))).alias(f"{c}_taken") for c in classes)))
    often = counts.where(F.greatest(*(F.col(c) * scale[c] for c in classes)) >= LEAST_PAIRS).orderBy("key").toPandas()
    keys = often["key"].to_numpy(np.int64)
    left, right = keys >> 32, keys & 0xFFFFFFFF
    shared = (before + 0.5) / (before + 0.5).sum()
    word, context, pair = [], [], []
    for c in classes:
        found = by_word[c].to_numpy() * kinds_scale[c]
        taken = np.minimum(found, DISCOUNT)
        single = (found - taken + max(taken.sum(), 1) * shared) / max(found.sum(), 1)
        total = by_left[c].to_numpy() * scale[c]
        rest = np.where(total > 0, by_left[f"{c}_taken"].to_numpy() / np.maximum(total, 1e-9), 1.0)
        high = np.maximum(often[c].to_numpy(float) * scale[c] - DISCOUNT, 0) / np.maximum(total[left], 1e-9)
        word.append(np.log(single))
        context.append(np.log(rest))
        pair.append(np.log(1 + high / (rest[left] * single[right])))
    ordinary = by_left["ordinary"].to_numpy(float)
    common = ordinary >= COMMON_SHARE * max(ordinary.sum(), 1)
    common[0] = False  # rare words, insults among them
    return Model(
        vocabulary, word[1] - word[0], context[1] - context[0], np.append(keys, np.iinfo(np.int64).max), np.append(pair[1] - pair[0], 0), common
    )


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """A model from labelled documents; `labels` has (doc_id, label), 1 for toxic.

    Each class is counted on at most `per_class` documents, chosen by a hash of their
    id. Words and pairs get entries of their own from `LEAST_COUNT` and `LEAST_PAIRS`
    occurrences on, in classes made equally large. The shared counts cover every document.
    The test rows of the sample are kept from the counts to fit the logistic curve.
    """
    chosen, sizes = labelled_sample(docs, labels, per_class)
    counted = chosen.where("NOT test").select("text", "label")

    schema = "key long, ordinary long, toxic long"
    total = [F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")]
    found = stored(counted.mapInArrow(_count(None), schema).groupBy("key").agg(*total), "words")
    scale = _even(found.agg(*total).first().asDict())
    frequent = found.where(F.col("ordinary") * scale["ordinary"] + F.col("toxic") * scale["toxic"] >= LEAST_COUNT)
    # rarer words share one entry
    vocabulary = np.append(np.sort(frequent.select("key").toPandas()["key"].to_numpy(np.int64)), np.iinfo(np.int64).max)
    pairs = stored(counted.mapInArrow(_count(vocabulary), schema).groupBy("key").agg(*total), "pairs")

    masks = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_contexts(vocabulary), "key long, mask long").groupBy("key").agg(F.bit_or("mask").alias("mask"))
    lowest = masks.select("key", F.log2(F.expr("~mask & (mask + 1)").cast("double")).alias("r")).toPandas()
    r = np.zeros((len(vocabulary) + 1) * SKETCHES)
    r[lowest["key"].to_numpy(np.int64)] = lowest["r"].to_numpy(float)
    r = r.reshape(-1, SKETCHES)
    model = _model(vocabulary, pairs, np.where(r.any(axis=1), SKETCHES / 0.77351 * 2 ** r.mean(axis=1), 0))

    test = _evidence(chosen.where("test"), model, "label long").toPandas()
    y = test["label"].to_numpy(float)
    x = test["evidence"].to_numpy(float)
    if len(x):
        even = [np.quantile(x[y == c], np.linspace(0, 1, 101)) for c in (0, 1) if (y == c).any()]  # as if both classes were equally large
        lower, middle, upper = np.quantile(np.concatenate(even), [0.1, 0.5, 0.9])
        model.low, model.high = middle - 2 * (middle - lower), middle + 2 * (upper - middle)
    model.slope, model.offset = logistic_fit(np.clip(x, model.low, model.high), y, class_weights(y, sizes))
    return model


def _evidence(rows: DataFrame, model: Model, keep: str) -> DataFrame:
    shared, name = rows.sparkSession.sparkContext.broadcast(model), keep.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column(name), pa.array(shared.value.evidence(batch.column("text")))], [name, "evidence"])

    return rows.select(name, "text").mapInArrow(run, f"{keep}, evidence double")


def with_score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """All rows with a score from 0 to 1, higher for toxic; a null text counts as empty.

    An existing column of that name is replaced.
    """
    shared, rows = docs.sparkSession.sparkContext.broadcast(model), docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            logit = shared.value.evidence(batch.column("text")) * shared.value.slope + shared.value.offset
            scores = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, `{column}` double")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) per row."""
    return with_score(docs.select("doc_id", "text"), model, "score").select("doc_id", "score")
