"""Positions of rows in a global order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.plans.storage import stored

# A row's monotonically increasing id is its partition's number and, in so many low bits, its place there.
PLACE_BITS = 33


def with_ranks(rows: DataFrame, order: str, column: str = "rank") -> DataFrame:
    """``rows`` with their 1-based position by ``order``; equal values get neighbouring positions.

    Rows are dealt to ranges of ``order`` and sorted there. A row's rank is its place
    in its range plus the sizes of the ranges before it, a list as short as the
    number of partitions. The dealing is written down, as ranges may be cut otherwise
    when a lost one is dealt again."""
    number = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(order).sortWithinPartitions(order)
    dealt = stored(ranges.withColumn("_number", number), "ranks", compression="zstd")
    part = F.shiftright("_number", PLACE_BITS)
    sizes = dealt.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_number").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    ranked = dealt.withColumn("_part", part).join(F.broadcast(before), "_part")
    return ranked.withColumn(column, place + F.col("_before") + 1).select(*rows.columns, column)
