"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into blocks by id range; each block keeps its vectors as a
forward index and the least and greatest value of every term (dimension). Per
query, blocks are visited in the order of their summed term maxima, and are
skipped once that bound is below the k-th score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored

BLOCK = 512
BLOCKS_PER_GROUP = 32
QUERIES_PER_PACK = 2048
SCALE = 256


def quantized(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, terms), and the columns to `keep`, with terms floor(scale * x); vectors that are null or hold null or non-finite values are left out."""
    x = F.col(vector_col)
    sound = x.isNotNull() & F.forall(x, lambda v: F.coalesce(v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    terms = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.where(sound & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), terms.alias("terms"), *keep)


def _packed(size: int):
    """Rows in runs of `size`: their ids and a matrix of their terms, shorter vectors filled with 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch.slice(i, size)
                each = [np.asarray(t.values, np.int64) for t in part.column("terms")]
                rows = np.zeros((len(each), max(map(len, each))), np.int64)
                for row, t in zip(rows, each, strict=True):
                    row[: len(t)] = t
                ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.record_batch([pa.array([ids.tobytes()], pa.binary()), pa.array([rows.tobytes()], pa.binary())], ["ids", "terms"])

    return run


def _unpacked(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for ids, terms in zip(table.column("ids"), table.column("terms"), strict=True):
        ids = np.frombuffer(ids.as_py(), np.int64)
        out.append((ids, np.frombuffer(terms.as_py(), np.int64).reshape(len(ids), -1)))
    return out


def _best(found: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The k best of rows (query, score, id), ties to the smaller id."""
    query, score, own = found
    order = np.lexsort((own, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(x[order][rank < k] for x in (found[0], score, own))


def search_blocks(ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """Rows (query number, score, id) of each query's k best vectors other than its own."""
    width = max([queries.shape[1], *(t.shape[1] for _, t in blocks)])
    widen = lambda t: np.pad(t, ((0, 0), (0, width - t.shape[1])))
    queries, blocks = widen(queries), [(i, widen(t)) for i, t in blocks]
    low, high = (np.stack([f(t, axis=0) for _, t in blocks]) for f in (np.min, np.max))
    most = float(np.abs(queries).max(initial=0)) * float(max(np.abs(low).max(initial=0), np.abs(high).max(initial=0))) * width
    kind = float if most < 2**53 else np.int64  # doubles are exact up to there, and faster
    queries, low, high = (x.astype(kind) for x in (queries, low, high))
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    everyone = np.arange(len(queries))
    least = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, np.int64))
    for visited in order.T:
        live = everyone[bound[everyone, visited] >= least]
        if not len(live):
            break
        new = [best]
        for b in np.unique(visited[live]):
            who = live[visited[live] == b]
            own, terms = blocks[b]
            score = queries[who] @ terms.T.astype(kind)
            floor = np.partition(score, -k - 1, axis=1)[:, -k - 1] if score.shape[1] > k + 1 else np.full(len(who), score.min())
            row, column = np.nonzero((score >= np.maximum(floor, least[who])[:, None]) & (own[None, :] != ids[who][:, None]))
            new.append((who[row], score[row, column], own[column]))
        best = _best(tuple(np.concatenate(x) for x in zip(*new, strict=True)), k)
        last = np.flatnonzero(np.append(np.diff(best[0]) != 0, True))
        full = np.bincount(best[0], minlength=len(queries))[best[0][last]] == k
        least[best[0][last][full]] = best[1][last][full]
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k greatest inner products.

    Both tables have (id, terms) as `quantized` gives them. A query's own id is no
    candidate; ties go to the smaller id; fewer candidates give fewer rows. Packs
    of queries meet groups of blocks, so neither table is ever held whole.
    """
    blocks = vectors.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_packed(BLOCK), "ids binary, terms binary")
    packs = stored(queries.mapInArrow(_packed(QUERIES_PER_PACK), "ids binary, terms binary").withColumn("pack", F.monotonically_increasing_id()), "queries")
    blocks = stored(blocks, "blocks")
    groups = max(1, round(blocks.count() / BLOCKS_PER_GROUP))
    group = F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group")
    numbers = F.array(*(F.lit(r.pack) for r in packs.select("pack").collect())).cast("array<bigint>")
    left = blocks.select("ids", "terms", group, F.explode(numbers).alias("pack"))
    right = packs.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            (ids, terms), = _unpacked(right)
            who, score, own = search_blocks(ids, terms, _unpacked(left), k)
            out = [ids[who], own, score.astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    found = left.groupBy("pack", "group").cogroup(right.groupBy("pack", "group")).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
