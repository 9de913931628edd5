"""Bounded samples of labelled documents, and the curve that turns evidence into a score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored

ONE_IN = 5


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """(text, label, test) of labelled documents, and how many labels each class has.

    `labels` has (doc_id, label) with label 0 or 1; other rows are ignored. At most
    `per_class` of each class are chosen by a hash of their id, so the sample is
    bounded and stays the same; one in `ONE_IN` is marked as a test row.
    """
    labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("label").cast("long").alias("label"))
    sizes = dict(labels.groupBy("label").count().collect())
    mark = F.xxhash64("doc_id")
    ones, zeros = (labels.where(F.col("label") == c).orderBy(mark, "doc_id").limit(per_class) for c in (1, 0))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # at most 2 * per_class rows of 16 bytes are broadcast
    chosen = texts.join(F.broadcast(stored(ones.union(zeros).dropDuplicates(["doc_id"]), "labelled")), "doc_id")
    return stored(chosen.select("text", "label", (F.pmod(mark, F.lit(ONE_IN)) == 0).alias("test")), "labelled"), sizes


def class_weights(y: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
    """Weights that give sampled rows of either class its share among all labels."""
    share = np.array([sizes.get(c, 0) / max((y == c).sum(), 1) for c in (0, 1)]) / max(sum(sizes.values()), 1) * len(y)
    return share[y.astype(int)]


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton's method with a slight pull to zero."""
    scale = max(float(x.std()) if len(x) else 0.0, 1e-9)
    rows, at = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        pull = 1e-3 * np.array([1.0, 1.0])
        slope = rows.T @ (weight * (p - y)) + pull * at
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag(pull)
        at = at - np.clip(np.linalg.solve(bend, slope), -5, 5)
    return float(at[0] / scale), float(at[1])
