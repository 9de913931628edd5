"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own features, those of the lines beside
it, and the labels of its neighbours. A document's quality is the mean
probability that a line is good, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.labelled import class_weights, labelled_sample, logistic_fit
from parcelbook.llm.words import mix, slices, words

PER_CLASS = 2_000
MOST_LINES = 64
ROUNDS = 150
NEWLINE = np.arange(256) == 10
LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
UPPER = np.array([65 <= b < 91 for b in range(256)])
DIGIT = np.array([48 <= b < 58 for b in range(256)])
BLANK = np.array([b in b" \t\r\x0b\x0c" for b in range(256)])
STOP = np.array([b in b".!?:;\"'" for b in range(256)])


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that is not empty, with its length and the first line of each text.

    A line's own features are followed by those of the line before and after it.
    """
    lines = words(texts, NEWLINE)
    data, starts, ends, text = lines.data, lines.starts, lines.ends, lines.text_of
    length = (ends - starts).astype(float)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        return (total[ends] - total[starts]) / length

    letters, blanks = share(LETTER), share(BLANK)
    found = words(texts)
    n = np.searchsorted(found.starts, ends) - np.searchsorted(found.starts, starts)
    line = np.repeat(np.arange(len(starts)), n)
    distinct = np.unique(mix(found.hashes() + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    variety = np.bincount(line[distinct], minlength=len(starts)) / np.maximum(n, 1)
    # a line is repeated if an equal one stands in the same text
    content = mix(lines.hashes() + text.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    _, which, times = np.unique(content, return_inverse=True, return_counts=True)
    signs = 1 - letters - blanks - share(DIGIT)
    own = np.stack([
        np.ones(len(starts)), np.log1p(length) / 5, letters, share(UPPER), share(DIGIT), np.minimum(signs * 5, 2), variety, np.minimum(variety * n / 20, 2),
        times[which] > 1, STOP[data[ends - 1]] if len(ends) else length, np.minimum(length / np.maximum(n, 1) / 10, 3), signs > 0.1,
    ], 1).astype(float)
    inner = np.zeros(len(starts) + 1, bool)
    inner[1:-1] = text[1:] == text[:-1]
    before = np.where(inner[:-1, None], np.roll(own, 1, axis=0), 0)
    after = np.where(inner[1:, None], np.roll(own, -1, axis=0), 0)
    return np.concatenate([own, before, after], 1), length, lines.first


@dataclass
class Chain:
    """Weights of the features for a good line, log-weights of label changes, and the score's curve."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and expected label changes, by the forward-backward algorithm."""
        unary = np.stack([np.zeros(len(features)), np.clip(features @ self.weights, -30, 30)], 1)
        emit = np.exp(unary - unary.max(axis=1, keepdims=True))
        move = np.exp(self.change - self.change.max())
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        start, sizes = first[:-1][order], sizes[order]
        most = int(sizes.max(initial=0))
        active = np.searchsorted(-sizes, -np.arange(most))  # texts with more than t lines
        ahead, back = emit.copy(), np.ones_like(emit)
        for t in range(most):
            at = start[: active[t]] + t
            if t:
                ahead[at] *= ahead[at - 1] @ move
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        for t in range(most - 2, -1, -1):
            at = start[: active[t + 1]] + t
            back[at] = (emit[at + 1] * back[at + 1]) @ move.T
            back[at] /= back[at].sum(axis=1, keepdims=True)
        both = ahead * back
        inner = np.ones(len(features), bool)
        inner[first[:-1][np.diff(first) > 0]] = False
        at = np.flatnonzero(inner)
        pairs = ahead[at - 1][:, :, None] * move * (emit[at] * back[at])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log-odds of each text's mean line quality, weighted by length; 0 without lines."""
        features, length, first = line_features(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        total = np.bincount(text, length, len(texts))
        mean = (np.bincount(text, length * self.good(features, first)[0], len(texts)) + 0.5) / (total + 1)
        return np.log(mean / (1 - mean))


def fit(features: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> Chain:
    """Maximum likelihood with a slight pull to zero (Adam steps); every line has its text's label."""
    sizes = np.diff(first)
    y = np.repeat(label, sizes)
    chain = Chain(np.zeros(features.shape[1]), np.zeros((2, 2)))
    stays = np.bincount(label.astype(int), np.maximum(sizes - 1, 0), 2)
    at = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for i in range(1, rounds + 1):
        p, pairs = chain.good(features, first)
        slope = np.concatenate([features.T @ (y - p), (np.diag(stays) - pairs).ravel()]) / max(len(y), 1) - 1e-3 * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        chain.weights, chain.change = at[:-4], at[-4:].reshape(2, 2)
    return chain


def _sampled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of at most `MOST_LINES` neighbouring lines of each text, from a place that its hash chooses."""
    for batch in slices(batches, "text"):
        features, _, first = line_features(batch.column("text"))
        sizes, mark = np.diff(first), batch.column("mark").to_numpy(zero_copy_only=False)
        start = first[:-1] + mark % np.maximum(sizes - MOST_LINES + 1, 1)
        rows = [features[a : a + min(n, MOST_LINES)].tobytes() for a, n in zip(start, sizes, strict=True)]
        yield pa.record_batch([batch.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Chain:
    """Fit on a sample of at most `per_class` documents of each class and `MOST_LINES` lines from any place of each.

    `labels` has (doc_id, label), 1 for good. The features of a line and the scores that
    the curve is fitted to come from whole texts. Without labels of both classes every score is 0.5.
    """
    chosen, sizes = labelled_sample(docs, labels, per_class)
    marked = chosen.where("NOT test").select("text", "label", F.abs(F.xxhash64("text") % (1 << 31)).alias("mark"))
    learn = marked.mapInArrow(_sampled_lines, "label long, lines binary").toPandas()
    width = line_features(pa.array([""]))[0].shape[1]
    parts = [np.frombuffer(x).reshape(-1, width) for x in learn["lines"]]
    first = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
    chain = fit(np.concatenate([np.zeros((0, width)), *parts]), first, learn["label"].to_numpy(float))

    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("label"), pa.array(shared.value.evidence(batch.column("text")))], ["label", "evidence"])

    test = chosen.where("test").select("text", "label").mapInArrow(run, "label long, evidence double").toPandas()
    y = test["label"].to_numpy(float)
    chain.slope, chain.offset = logistic_fit(test["evidence"].to_numpy(float), y, class_weights(y, sizes))
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, score) per row: 0 to 1, higher for good. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            logit = shared.value.evidence(batch.column("text")) * shared.value.slope + shared.value.offset
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
