"""First-row-per-key selection shared by staging and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per value of ``key``, the row with the lowest ``order_col``.

    A grouped ``min`` over a struct led by ``order_col`` is aggregated
    partially on each map task before the shuffle, so a key holding a large
    share of the rows sends one row per task, not all of its rows, to a
    single reducer. ``dropDuplicates`` would pick an arbitrary winner.
    The lowest ``order_col`` is an aggregate of its own, so that a reader of
    the keys alone does not shuffle the other columns.
    Rows whose key is null are dropped.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_first")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order_col).alias(order_col), first)
        .select(order_col, F.col(key), *[F.col("_first." + c).alias(c) for c in others])
    )
