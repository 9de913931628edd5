"""Conversations that begin alike, as a trie, with totals over its subtrees.

A node stands for all conversations that share their first turns, and is named
by the smallest of their ids and by its depth. Totals are rolled up by centroid
decomposition: every part of the trie is split at the deepest node that more than
half of the part's weight lies below, the total below this node is added to it and
to all nodes above it in the part, and the pieces are split again. The weight halves
each time, so the number of rounds is the logarithm of the number of turns, however
long the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored
from parcelbook.operators.joins import DEFAULT_HOT_SHARE, lookup

SPACES = r"[\x20\x09-\x0D]+"
#: Ids in such a range are listed together before a list is hashed.
RANGE = 1 << 16


def _words(text: Column) -> Column:
    return F.size(F.filter(F.split(text, SPACES), lambda w: w != "")).cast("long")


def _places(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """A row per conversation and depth, from 0: path (equal for equal openings), rest (depths from here on) and words."""
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    said = turns.where("conv_id IS NOT NULL").select("conv_id", F.lit(True).alias("said"), "turn", text("role"), text("text"))
    starts = ids.where("conv_id IS NOT NULL").select("conv_id", F.lit(False).alias("said"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    rows = said.union(starts.distinct()).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    # sums of 64-bit hashes that depend on the depth: openings are told apart by 128 bits
    sums = [F.sum(F.xxhash64(F.lit(salt), "depth", "role", "text").cast("decimal(38,0)")).over(order) for salt in (1, 2)]
    return rows.select("conv_id", "depth", F.concat_ws(" ", "depth", *sums).alias("path"), (F.count("*").over(whole) - F.col("depth")).alias("rest"), _words(F.col("text")).alias("words"))


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all lists of a node in a row, joined by commas; rows come in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield _hash_rows(done)
    if now:
        yield _hash_rows([(*now, digest.hexdigest())])


def _hash_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["node", "depth", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """Per node the hash of the ids that end there. Ranges of ids are listed first, so that no long list is held."""
    part = F.floor(F.col("conv_id") / RANGE).alias("part")
    lists = rows.where("rest = 1").groupBy("node", "depth", part).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    lists = lists.repartition("node", "depth").sortWithinPartitions("node", "depth", "part").select("node", "depth", "ids")
    return lists.mapInArrow(_list_hashes, "node long, depth long, ends_sha256 string")


def subtree_sums(tree: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """(node, depth, values): each value summed over the node and all nodes below it.

    `tree` has (node, depth, weight, values), where a node's weight is that of its
    whole subtree, and `paths` (conv_id, depth, node, up): the node at each depth of
    the conversation that names a node, and the one above.
    """
    live = tree.select("node", "depth", "weight", *values, F.struct(F.lit(None).cast("long").alias("node"), F.lit(0).cast("long").alias("depth")).alias("part"))
    branches = paths.select(F.col("conv_id").alias("node"), (F.col("depth") - 1).alias("at"), F.col("node").alias("branch"), "up")
    added = []
    while True:
        whole = live.groupBy("part").agg(F.max("weight").alias("whole"))
        above = live.join(whole, live.part.eqNullSafe(whole.part)).drop(whole.part).where("2 * weight > whole")
        centre = stored(above.groupBy("part", "whole").agg(F.max(F.struct("depth", "node", "weight")).alias("centre")), "centres")
        if centre.isEmpty():
            break
        at = F.col("centre.depth").alias("at")
        split = live.join(centre, live.part.eqNullSafe(centre.part)).drop(centre.part).select("*", at).join(branches, ["node", "at"], "left")
        here = (F.col("depth") == F.col("at")) & (F.col("node") == F.col("centre.node"))
        below = (F.col("depth") > F.col("at")) & (F.col("up") == F.col("centre.node"))
        side = F.when(here, 0).when(below, 1).otherwise(-1).alias("side")
        split = stored(split.select("node", "depth", "weight", *values, "part", "whole", "centre", "branch", "at", side), "parts")

        total = split.where("side >= 0").groupBy("part").agg(*(F.sum(v).alias(v) for v in values))
        path = split.where("side <= 0 AND 2 * weight > whole").select("node", "depth", "part")
        added.append(path.join(total, path.part.eqNullSafe(total.part)).select("node", "depth", *values))
        is_below, on_path = F.col("side") == 1, F.expr("2 * weight > whole")
        live = split.where("side <> 0").select(
            "node", "depth", F.when(~is_below & on_path, F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")).alias("weight"), *values,
            F.when(is_below, F.struct(F.col("branch").alias("node"), (F.col("at") + 1).alias("depth"))).otherwise(F.col("part")).alias("part"),
        )
    sums = tree.select("node", "depth", *values).limit(0)
    for rows in added:
        sums = sums.union(rows)
    return sums.groupBy("node", "depth").agg(*(F.sum(v).alias(v) for v in values))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, the root without turns included.

    `turns` has (conv_id, turn, role, text); `ids` (conv_id) names conversations that
    may have no turns. Turns follow each other by turn (null first), role and text;
    null roles and texts are empty, rows without a conv_id are left out and repeated
    rows are turns each. Returned: conv_id, the smallest that begins like this; depth;
    parent_conv_id (null for the root); n_convs that begin like this; n_children;
    n_leaves in the subtree; saved_tokens, the words that need not be stored again
    in the subtree if equal openings are stored once; ends_sha256, a hash of the
    ascending ids of conversations that end here. Without conversations no rows.
    """
    every = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    places = stored(_places(turns, every), "places")
    nodes = places.groupBy("path", "depth").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.sum("rest").alias("weight"), F.max("words").alias("words"))
    nodes = stored(nodes, "nodes")
    # nodes that many conversations share; each holds a hundredth of all rows, so there are at most a hundred
    hot = [r.path for r in nodes.where(F.col("n_convs") >= max(2, places.count() * DEFAULT_HOT_SHARE)).select("path").collect()]
    rows = stored(lookup(places, nodes, "path", "path", "node", "node", hot).select("conv_id", "depth", "node", "rest"), "rows")

    # a conversation names a node only if it names the one where it ends
    naming = rows.where("rest = 1 AND node = conv_id").select("conv_id")
    up = F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    paths = stored(rows.join(naming, "conv_id", "left_semi").select("conv_id", "depth", "node", up.alias("up")), "paths")
    tree = paths.where("node = conv_id").select("node", "depth", "up").join(nodes.drop("path"), ["node", "depth"])
    children = tree.where("depth > 0").groupBy(F.col("up").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, ["node", "depth"], "left").fillna(0, ["n_children"])
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    tree = stored(tree.withColumns({"n_leaves": leaf, "saved_tokens": saved}), "trie")

    sums = subtree_sums(tree, paths, ["n_leaves", "saved_tokens"])
    out = tree.drop("n_leaves", "saved_tokens").join(sums, ["node", "depth"]).join(_ends(rows), ["node", "depth"], "left")
    return out.select(
        F.col("node").alias("conv_id"), "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
