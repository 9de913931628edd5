"""Training texts from reply trees.

A message names the message it answers. Self-joins that double their reach in
every step walk from each leaf to its root; branches are ranked by their mean
score, and each chosen branch becomes one text with marked turns and the spans
to learn from. Control strings inside messages are broken up so that they can
never be read as marks, and can be restored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.llm.stored import stored

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Marks of this template and of other common ones.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<|begin_of_text|>", "<|eot_id|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    r"""Break control strings: `\` becomes `\-`, and `\.` goes behind a control string's first sign."""
    text = F.replace(text, F.lit("\\"), F.lit("\\-"))
    for c in CONTROL:
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\.{c[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.replace(F.replace(text, F.lit("\\."), F.lit("")), F.lit("\\-"), F.lit("\\"))


def linear_threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Turns are taken in order, those without a number last; equal numbers are
    ordered by role and text, and repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    at = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree_id"), at.alias("message_id"), "role", "text").select(
        "tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, height, message_id) for each message on the way from a leaf up to its root.

    Height counts from the leaf. A message whose parent is missing is a root;
    messages that answer each other in a circle have none and are left out.
    """
    ids = messages.where("message_id IS NOT NULL").select("tree_id", "message_id", "parent_id")
    known = ids.select(F.col("tree_id").alias("t"), F.col("message_id").alias("p")).distinct()
    up = stored(ids.join(known, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("p"))).select("tree_id", F.col("message_id").alias("low"), F.col("p").alias("high")).distinct(), "replies")
    answered = up.select(F.col("tree_id").alias("t"), F.col("high").alias("p")).distinct()
    leaf = ids.join(answered, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("p")), "left_anti")
    paths = leaf.select("tree_id", F.col("message_id").alias("leaf_id"), F.lit(0).cast("long").alias("height"), "message_id").distinct()
    limit, reach = math.ceil(math.log2(up.count() + 2)), 0
    while reach <= limit and not up.isEmpty():
        step = up.select(F.col("tree_id").alias("t"), "low", "high")
        higher = paths.join(step, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("low")))
        paths = stored(paths.union(higher.select("tree_id", "leaf_id", F.col("height") + (1 << reach), "high")), "paths")
        next_step = step.select("t", F.col("low").alias("middle"), F.col("high").alias("top"))
        up = stored(up.join(next_step, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("high") == F.col("middle"))).select("tree_id", "low", F.col("top").alias("high")), "replies")
        reach += 1
    if not up.isEmpty():  # only a circle is longer than all messages together
        lost = up.select(F.col("tree_id").alias("t"), "low").distinct()
        paths = paths.join(lost, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("leaf_id") == F.col("low")), "left_anti")
    return paths


def conversations(messages: DataFrame, best: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One row per branch: tree_id, leaf_id, rank, score, n_turns, text and loss_spans.

    `messages` has (tree_id, message_id, parent_id, role, text, score). Rank 1 is
    the branch with the highest mean score (null: 0), ties to the smaller leaf;
    `best` keeps so many of each tree. `loss_spans` are the code points (start,
    length) of the texts said by `learn_from`. Null roles and texts are empty.
    """
    marked = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    whole = branches(messages).join(marked, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m")))
    opening = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    turn = F.struct((-F.col("height")).alias("at"), F.concat(opening, "text", F.lit(END)).alias("text"), F.length(opening).alias("skip"), F.length("text").alias("said"), (F.col("role") == learn_from).alias("learn"))
    grouped = whole.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    ranked = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")))
    ranked = ranked.where(F.col("rank") <= best) if best else ranked
    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        span = F.array(F.struct((state.end + t.skip).alias("start"), t.said.alias("length")))
        return F.struct((state.end + F.length(t.text)).alias("end"), F.when(t.learn, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return ranked.select(
        "tree_id", "leaf_id", "rank", "score", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: t.text), "").alias("text"),
        F.aggregate("turns", empty, add, lambda s: s.spans).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """Array of (role, text) from a formatted conversation."""
    parts = F.filter(F.split(text, F.lit(r"<\|im_end\|>")), lambda p: p != "")
    body = lambda p: F.substring_index(p, MIDDLE, -1)
    role = lambda p: F.replace(F.substring_index(p, MIDDLE, 1), F.lit(START), F.lit(""))
    return F.transform(parts, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(body(p)).alias("text")))


def read_loss(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return unescape(F.array_join(F.transform(spans, lambda s: F.substring(text, s.start + 1, s.length)), ""))
