"""Hard negatives: rows of another label that score nearly as high as a positive.

Anchors are joined into spanning trees of near neighbours. If an anchor lies at
distance d from its parent, its score with a row differs from the parent's by at
most d times the row's norm. So scores at a parent bound those of its children,
and only rows whose bounds reach into the wanted window are scored again.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored

POSITIVES = 5
NEGATIVES = 10
#: Percent of the positive's score that a hard negative has at least and at most.
LEAST, MOST = 30, 90
ANCHORS_PER_TREE = 512
TREES_PER_BUNDLE = 64
ROWS_PER_GROUP = 32_768
BLOCK = 4096
_FAR = 1 << 62


def matrix(terms: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """A row per vector; shorter ones are filled with zeros."""
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    size, flat = np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(size), max(width, int(size.max(initial=0)))), np.int64)
    rows[np.arange(rows.shape[1]) < size[:, None]] = flat
    return rows


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A least spanning tree: the points from the root outwards, each one's parent as a place in that order, and its distance."""
    x = points.astype(float)
    near, parent, out = np.full(len(x), np.inf), np.zeros(len(x), np.int64), []
    place, distance = np.zeros(len(x), np.int64), np.zeros(len(x))
    here = 0
    for step in range(len(x)):
        place[here], distance[here] = step, near[here] if step else 0
        out.append(here)
        near[here] = -1
        away = np.sqrt(((x - x[here]) ** 2).sum(axis=1))
        closer = away < near
        near[closer], parent[closer] = away[closer], here
        here = int(np.argmin(np.where(near < 0, np.inf, near)))
    order = np.array(out, np.int64)
    return order, place[parent[order]], distance[order]


def _trees(anchors: pa.Table) -> pa.Table:
    """The anchors of one tree, in its order, with place, parent and distance."""
    order, parent, distance = spanning_tree(matrix(anchors.column("terms")))
    rows = anchors.take(pa.array(order)).select(["tree", "id", "label", "terms"])
    for name, values in (("place", np.arange(len(order))), ("parent", parent), ("distance", distance)):
        rows = rows.append_column(name, pa.array(values))
    return rows


def search(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int, same: bool) -> list[tuple[np.ndarray, ...]]:
    """Per anchor and window, its k best rows of the same or another label, as (anchor, window, row, score).

    `anchors` come in the order of their tree; `low` and `high` hold their windows, ends included.
    """
    most = float(np.abs(anchors["terms"]).max(initial=0)) * float(np.abs(rows["terms"]).max(initial=0)) * rows["terms"].shape[1]
    kind = float if most < 2**53 else np.int64  # doubles are exact up to there, and faster
    terms, points = rows["terms"].astype(kind), anchors["terms"].astype(kind)
    norm = np.sqrt((rows["terms"].astype(float) ** 2).sum(axis=1)) * (1 + 1e-9) + 1e-9
    least, greatest = (np.zeros((len(points), len(terms))) for _ in range(2))
    found = []
    for i, point in enumerate(points):
        reach = anchors["distance"][i] * (1 + 1e-9) * norm if i else np.inf
        up = anchors["parent"][i]
        least[i], greatest[i] = least[up] - reach, greatest[up] + reach
        low, high = anchors["low"][i], anchors["high"][i]
        fits = ((rows["label"] == anchors["label"][i]) == same) & (rows["id"] != anchors["id"][i])
        open_rows = np.flatnonzero(fits & (greatest[i] >= low.min(initial=_FAR)) & (least[i] <= high.max(initial=-_FAR)))
        if not i:
            open_rows = np.arange(len(terms))  # the root's scores bound all others
        score = terms[open_rows] @ point
        least[i, open_rows] = greatest[i, open_rows] = score
        chosen = fits[open_rows] & (score >= low.min(initial=_FAR))
        open_rows, score = open_rows[chosen], score[chosen]
        best = np.argsort(-score, kind="stable")  # rows come in the order of their ids
        for window, (a, b) in enumerate(zip(low, high, strict=True)):
            first = best[(score[best] >= a) & (score[best] <= b)][:k]
            found.append((np.full(len(first), i), np.full(len(first), window), open_rows[first], score[first].astype(np.int64)))
    return found


def _bundle_search(k: int, same: bool):
    def run(rows: pa.Table, bundle: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(rows) and len(bundle):
            rows, bundle = rows.sort_by("id"), bundle.sort_by([("tree", "ascending"), ("place", "ascending")])
            one, two = matrix(rows.column("terms")), matrix(bundle.column("terms"))
            width = max(one.shape[1], two.shape[1])
            one, two = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (one, two))
            plain = lambda t, names: {n: t.column(n).to_numpy() for n in names}
            all_rows = plain(rows, ["id", "label"]) | {"terms": one}
            all_anchors = plain(bundle, ["id", "label", "parent", "distance"]) | {"terms": two, "low": matrix(bundle.column("low")), "high": matrix(bundle.column("high"))}
            windows = np.diff(bundle.column("low").combine_chunks().offsets.to_numpy())
            past = np.arange(all_anchors["low"].shape[1]) >= windows[:, None]
            all_anchors["low"][past], all_anchors["high"][past] = _FAR, -_FAR
            starts = np.flatnonzero(np.diff(bundle.column("tree").to_numpy(), prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(bundle)], strict=True):
                tree = {n: v[a:b] for n, v in all_anchors.items()}
                for i in range(0, len(rows), BLOCK):
                    block = {n: v[i : i + BLOCK] for n, v in all_rows.items()}
                    for who, window, row, score in search(tree, block, k, same):
                        for column, values in zip(out, (tree["id"][who], window, block["id"][row], score), strict=True):
                            column.append(values)
        return pa.table(dict(zip(("anchor_id", "window", "id", "score"), map(np.concatenate, out), strict=True)))

    return run


def _best(rows: DataFrame, groups: int, trees: DataFrame, k: int, same: bool) -> DataFrame:
    """(anchor_id, window, id, score, rank): the k best rows in each window of each anchor.

    Groups of rows meet bundles of trees, so neither table is ever held whole.
    """
    bundle = F.floor(F.col("tree") / TREES_PER_BUNDLE)
    bundles = (trees.agg(F.max("tree")).first()[0] or 0) // TREES_PER_BUNDLE
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    left = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), every(bundles).alias("bundle"))
    right = trees.select("*", bundle.alias("bundle"), every(groups - 1).alias("group"))
    pairs = left.groupBy("bundle", "group").cogroup(right.groupBy("bundle", "group"))
    found = pairs.applyInArrow(_bundle_search(k, same), "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have (id, label, terms), terms being whole numbers; the score of two
    rows is their inner product. An anchor's positives are the `positives` other rows
    of its label with the highest scores. For each, the `negatives` rows of other
    labels with the highest scores from `least` to `most` percent of the positive's
    are returned; ties go to the smaller id, fewer rows give fewer results, and an
    anchor without positives or negatives gives none. Rows with a null are left out.
    Of anchors that share an id the one with the smallest label and terms counts;
    other rows that share an id are candidates each.
    """
    rows = stored(vectors.select("id", F.col("label").cast("long").alias("label"), "terms").dropna(), "rows")
    chosen = anchors.select("id", F.col("label").cast("long").alias("label"), "terms").dropna()
    chosen = stored(chosen.groupBy("id").agg(F.min(F.struct("label", "terms")).alias("a")).select("id", "a.*"), "anchors")
    groups = max(ceil(rows.count() / ROWS_PER_GROUP), rows.sparkSession.sparkContext.defaultParallelism)
    tree = F.pmod(F.xxhash64("id"), F.lit(ceil(chosen.count() / ANCHORS_PER_TREE) or 1))
    shape = "tree long, id long, label long, terms array<long>, place long, parent long, distance double"
    trees = stored(chosen.withColumn("tree", tree).groupBy("tree").applyInArrow(_trees, shape), "trees")

    anywhere = trees.withColumn("low", F.array(F.lit(-_FAR))).withColumn("high", F.array(F.lit(_FAR)))
    near = stored(_best(rows, groups, anywhere, positives, True), "positives")
    floor = lambda x: f"({x} - pmod({x}, 100)) div 100"
    ends = {"low": F.expr(f"-({floor(f'-{least} * score')})"), "high": F.expr(floor(f"{most} * score"))}
    limits = near.withColumns(ends).groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "low", "high"))).alias("windows"))
    window = lambda end: F.coalesce(F.col(f"windows.{end}"), F.array().cast("array<long>")).alias(end)
    # anchors without positives stay, as their trees need them
    wanted = trees.join(limits, "id", "left").select(*trees.columns, window("low"), window("high"))
    hard = _best(rows, groups, wanted, negatives, False)
    ahead = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(ahead, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
