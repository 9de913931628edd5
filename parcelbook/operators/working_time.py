"""How long couriers were under way, and with how many orders at once.

An order is under way from its order time until just before its delivery time. The
number of orders under way is a running total of starts less ends. It is added up per
day first and within each day after that, so no task sees more than a courier's day,
and an order that lasts for months takes no more rows than a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.functions import calendar as C
from parcelbook.operators import ledger as L

MICROS_PER_HOUR = 3_600_000_000.0
COURIER_MONTH = ["courier_id", "settlement_year", "settlement_month"]


def time_under_way(facts: DataFrame) -> DataFrame:
    """Per courier and order month: busy_micros, the time with at least one of the month's
    orders under way, and most_at_once. Orders delivered no later than ordered take no time;
    a courier-month that has no others gets no row."""
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("order_ts", 1), ("delivery_ts", -1))])
    moments = L.with_period(facts).where("delivery_ts > order_ts").select(*COURIER_MONTH, F.inline(ends))
    moments = moments.withColumn("day", F.to_date("at")).groupBy(*COURIER_MONTH, "day", "at").agg(F.sum("change").alias("change"))

    by_day = Window.partitionBy(*COURIER_MONTH).orderBy("day")
    days = moments.groupBy(*COURIER_MONTH, "day").agg(F.sum("change").alias("day_change"), F.min("at").alias("first"))
    before = (F.sum("day_change").over(by_day) - F.col("day_change")).alias("before")
    days = days.select(*COURIER_MONTH, "day", before, F.lead("first").over(by_day).alias("next_day"))

    within = Window.partitionBy(*COURIER_MONTH, "day").orderBy("at")
    steps = moments.join(days, [*COURIER_MONTH, "day"]).select(
        *COURIER_MONTH,
        "at",
        (F.col("before") + F.sum("change").over(within)).alias("at_once"),
        F.coalesce(F.lead("at").over(within), "next_day").alias("until"),
    )
    busy = F.when(F.col("at_once") > 0, C.micros_between(F.col("at"), F.col("until")))
    return steps.groupBy(*COURIER_MONTH).agg(F.sum(busy).cast("bigint").alias("busy_micros"), F.max("at_once").alias("most_at_once"))


def hourly_earnings(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Every courier-month's reward beside the hours under way; the hourly reward is null without any."""
    hours = F.coalesce(F.col("busy_micros"), F.lit(0)) / F.lit(MICROS_PER_HOUR)
    joined = L.all_months(facts, couriers).join(time_under_way(facts), COURIER_MONTH, "left").withColumn("busy_hours", hours)
    return joined.select(
        *COURIER_MONTH,
        "orders_count",
        "courier_reward_sum",
        "busy_hours",
        F.coalesce("most_at_once", F.lit(0)).cast("bigint").alias("most_at_once"),
        F.when(F.col("busy_hours") > 0, F.col("courier_reward_sum").cast("double") / F.col("busy_hours")).alias("reward_per_hour"),
    )
