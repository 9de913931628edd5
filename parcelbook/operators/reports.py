"""Reports on the feeds, the star schema and the ledger.

Grouped figures are aggregated before any join so a courier or address
with a large share of the rows is combined on the map side; rankings use
``row_number() <= k`` which Spark limits per partition before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelbook.functions import calendar as C
from parcelbook.functions import json_fields as J
from parcelbook.functions import tariff as T
from parcelbook.operators import facts as X
from parcelbook.operators import staging as S
from parcelbook.operators.keys import first_per_key
from parcelbook.operators.ledger import with_period
from parcelbook.plans.storage import checkpoint_root
from parcelbook.schemas import DELIVERY_KEY

# -- feeds -----------------------------------------------------------------


def courier_renames(courier_feed: DataFrame) -> DataFrame:
    """Later payloads of a courier whose name differs from its first one."""
    rows = S.classify(courier_feed, "_id").where(F.col("reason").isNull())
    parsed = J.with_parsed(rows.select("seq", "object_key", "payload"), "payload")
    named = J.select_fields(parsed, ["seq"], {"courier_key": F.col("object_key"), "name": J.text(F.col("_v"), "name")})
    first = first_per_key(named, "courier_key", "seq").select(
        "courier_key", F.col("seq").alias("first_seq"), F.col("name").alias("first_name")
    )
    later = named.join(first, "courier_key").where(
        (F.col("seq") > F.col("first_seq")) & ~F.col("name").eqNullSafe(F.col("first_name"))
    )
    return later.select(
        "courier_key", "first_seq", "first_name", F.col("seq").alias("later_seq"), F.col("name").alias("later_name")
    ).dropDuplicates(["later_seq"])


def repeated_order_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """Rows dropped at staging because their order arrived earlier."""
    rows = S.classify(delivery_feed, "order_id").where(F.col("reason").isNull())
    parsed = J.with_parsed(rows.select("seq", "object_key", "payload"), "payload")
    fields = {"order_key": F.col("object_key"), "delivery_id": J.text(F.col("_v"), "delivery_id")}
    keyed = J.select_fields(parsed, ["seq"], fields)
    kept = first_per_key(keyed, "order_key", "seq").select(
        "order_key", F.col("seq").alias("kept_seq"), F.col("delivery_id").alias("kept_delivery_id")
    )
    dropped = keyed.join(kept, "order_key").where(F.col("seq") > F.col("kept_seq"))
    return dropped.select(
        "order_key", "kept_seq", F.col("seq").alias("dropped_seq"), "kept_delivery_id",
        F.col("delivery_id").alias("dropped_delivery_id"),
    ).dropDuplicates(["dropped_seq"])


# -- staged deliveries -----------------------------------------------------


def shared_delivery_ids(parsed: DataFrame) -> DataFrame:
    """Delivery ids carried by two or more staged orders, and the order that
    gets the single fact (the lowest staging id)."""
    return (
        parsed.where(F.col("delivery_id").isNotNull())
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.min(F.struct("id", "order_id")).alias("_f"))
        .where(F.col("orders") >= 2)
        .select(
            "delivery_id",
            F.col("orders").cast("bigint"),
            F.col("_f.id").alias("first_id"),
            F.col("_f.order_id").alias("fact_order_key"),
        )
    )


def hours_between(start: F.Column, end: F.Column) -> F.Column:
    """Whole hours from start to end, rounded down (no time zone involved)."""
    micros = C.micros_between(start, end)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Staged orders landed after their order month was settled."""
    settle = C.settlement_time(F.col("order_ts"))
    return parsed.where(F.col("order_ts").isNotNull() & (F.col("fetched_at") > settle)).select(
        "id",
        F.col("order_id").alias("order_key"),
        "order_ts",
        "fetched_at",
        C.settlement_year(F.col("order_ts")).alias("settlement_year"),
        C.settlement_month(F.col("order_ts")).alias("settlement_month"),
        hours_between(settle, F.col("fetched_at")).alias("hours_late"),
    )


def orphan_courier_deliveries(parsed: DataFrame, couriers: DataFrame) -> DataFrame:
    """Courier ids named by staged deliveries that no courier row carries.
    Deliveries are aggregated per courier id before the anti join."""
    per_key = (
        parsed.where(F.col("courier_id").isNotNull())
        .groupBy(F.col("courier_id").alias("courier_key"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    )
    known = couriers.select(F.col("courier_id").alias("_k"))
    return per_key.join(known, per_key["courier_key"] == known["_k"], "left_anti").select(
        "courier_key", F.col("deliveries").cast("bigint"), "first_id", "last_id"
    )


def courier_late_arrival(parsed: DataFrame, couriers: DataFrame, staged_couriers: DataFrame) -> DataFrame:
    """Couriers whose own record landed after some of their deliveries."""
    arrived = couriers.join(staged_couriers.select("id", "fetched_at"), "id").select(
        F.col("courier_id").alias("courier_key"), F.col("fetched_at").alias("courier_fetched_at")
    )
    # Deliveries of a page share its landing time: counting them first keeps a busy courier's part of the join small.
    pages = (
        parsed.where(F.col("courier_id").isNotNull())
        .groupBy(F.col("courier_id").alias("courier_key"), "fetched_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = F.when(F.col("fetched_at") < F.col("courier_fetched_at"), F.col("_n")).otherwise(0)
    return (
        pages.join(arrived, "courier_key")
        .groupBy("courier_key", "courier_fetched_at")
        .agg(F.min("fetched_at").alias("first_delivery_fetched_at"), F.sum(before).alias("deliveries_before"))
        .where(F.col("courier_fetched_at") > F.col("first_delivery_fetched_at"))
        .select("courier_key", "courier_fetched_at", "first_delivery_fetched_at", F.col("deliveries_before").cast("bigint"))
    )


def new_addresses_by_month(parsed: DataFrame) -> DataFrame:
    """Addresses counted under the order month of their first staged row."""
    first = first_per_key(parsed.where(F.col("address").isNotNull()).select("address", "id", "order_ts"), "address", "id")
    return (
        first.groupBy(
            C.settlement_year(F.col("order_ts")).alias("settlement_year"),
            C.settlement_month(F.col("order_ts")).alias("settlement_month"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_addresses"))
    )


@F.pandas_udf(StringType())
def fold_address(text: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, inner runs collapsed to one space."""
    return text.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()))


def address_variants(addresses: DataFrame) -> DataFrame:
    """Addresses whose folded form is shared with another address."""
    folded = addresses.select(F.col("id").alias("address_id"), "address", fold_address(F.col("address")).alias("folded"))
    groups = (
        folded.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("address_id").alias("group_min_id"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return folded.join(groups, "folded").select("address_id", "address", "folded", "group_min_id")


# -- facts -----------------------------------------------------------------


def late_share_by_month(facts_with_arrival: DataFrame) -> DataFrame:
    """Per order month: facts, facts landed after the month was settled, share."""
    late = F.col("fetched_at") > C.settlement_time(F.col("order_ts"))
    return (
        with_period(facts_with_arrival)
        .groupBy("settlement_year", "settlement_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("facts"), F.count_if(late).cast("bigint").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("facts"))
    )


def rating_histogram(facts: DataFrame) -> DataFrame:
    return (
        with_period(facts)
        .groupBy("settlement_year", "settlement_month", "rate")
        .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    )


def approx_distinct_addresses(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per order month."""
    return (
        with_period(facts)
        .groupBy("settlement_year", "settlement_month")
        .agg(F.approx_count_distinct("address_id", rsd).cast("double").alias("distinct_addresses"))
    )


def delivery_minutes(facts: DataFrame) -> F.Column:
    return C.micros_between(F.col("order_ts"), F.col("delivery_ts")) / F.lit(60_000_000.0)


def delivery_time_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of delivery minutes per order month (rank
    error at most 1 / accuracy of the month's count)."""
    q = F.percentile_approx(delivery_minutes(facts), [0.5, 0.9, 0.99], accuracy)
    return (
        with_period(facts)
        .groupBy("settlement_year", "settlement_month")
        .agg(q.alias("_q"))
        .select(
            "settlement_year",
            "settlement_month",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def hot_addresses(facts: DataFrame, addresses: DataFrame, share: float = 0.0075) -> DataFrame:
    """Addresses holding at least ``share`` of all facts. Counts are exact:
    a grouped count is combined on the map side, so the busiest addresses
    cost no more than the rest. The default threshold lies between the
    1% that must be reported and the 0.5% that must not. The counts are
    checkpointed, as their total is needed first: facts are resolved once."""
    checkpoint_root(facts.sparkSession)
    counts = facts.groupBy("address_id").agg(F.count(F.lit(1)).alias("deliveries")).checkpoint(eager=True)
    total = counts.agg(F.sum("deliveries")).first()[0] or 0
    hot = counts.where(F.col("deliveries") >= F.lit(share * total))
    names = addresses.select(F.col("id").alias("address_id"), "address")
    return hot.join(names, "address_id", "left").select(
        "address_id", "address", F.col("deliveries").cast("double")
    )


def address_delivery_counts(facts: DataFrame, addresses: DataFrame) -> DataFrame:
    stats = facts.groupBy("address_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("courier_id").cast("bigint").alias("couriers"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    names = addresses.select(F.col("id").alias("address_id"), "address")
    return stats.join(names, "address_id", "left").select(
        "address_id", "address", "deliveries", "couriers", "first_order_ts", "last_order_ts"
    )


# -- ledger ----------------------------------------------------------------


def tier_distribution(stats: DataFrame, ledger: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """Per month and tier: couriers, how many were paid the minimum, payout."""
    tier = T.tier_number(F.col("rate_sum"), F.col("orders_count"), tariff)
    tiered = stats.select(
        "courier_id",
        "settlement_year",
        "settlement_month",
        tier.alias("tier"),
        T.on_minimum(tier, F.col("orders_total_sum"), F.col("orders_count"), tariff).alias("on_minimum"),
    )
    paid = tiered.join(
        ledger.select("courier_id", "settlement_year", "settlement_month", "courier_order_sum"),
        ["courier_id", "settlement_year", "settlement_month"],
    )
    return paid.groupBy("settlement_year", "settlement_month", "tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("couriers"),
        F.count_if("on_minimum").cast("bigint").alias("on_minimum"),
        F.sum("courier_order_sum").cast("decimal(19,2)").alias("payout_sum"),
    )


def top_couriers_by_reward(ledger: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(
        F.col("courier_reward_sum").desc(), F.col("courier_id").asc()
    )
    return (
        ledger.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("settlement_year", "settlement_month", "rank", "courier_id", "courier_name", "courier_reward_sum")
    )


def courier_year_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("courier_id", "settlement_year").agg(
        F.max("courier_name").alias("courier_name"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        F.sum("orders_total_sum").cast("decimal(19,2)").alias("orders_total_sum"),
        F.sum("courier_tips_sum").cast("decimal(19,2)").alias("courier_tips_sum"),
        F.sum("courier_reward_sum").cast("decimal(19,2)").alias("courier_reward_sum"),
    )


def reward_month_change(ledger: DataFrame) -> DataFrame:
    w = Window.partitionBy("courier_id").orderBy("settlement_year", "settlement_month")
    prev = F.lag(F.struct("settlement_year", "settlement_month", "courier_reward_sum")).over(w)
    out = ledger.select(
        "courier_id", "settlement_year", "settlement_month", "courier_reward_sum", prev.alias("_p")
    )
    return out.select(
        "courier_id",
        "settlement_year",
        "settlement_month",
        "courier_reward_sum",
        F.col("_p.settlement_year").alias("prev_year"),
        F.col("_p.settlement_month").alias("prev_month"),
        F.col("_p.courier_reward_sum").alias("prev_reward"),
        (F.col("courier_reward_sum") - F.col("_p.courier_reward_sum")).cast("decimal(19,2)").alias("change"),
    )


def restatement_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Courier-months added, removed or changed between the stored ledger
    (latest row per key) and a fresh settlement, over the stored months."""
    key = ["courier_id", "settlement_year", "settlement_month"]
    measures = [
        "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
        "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
    ]
    latest = stored.groupBy(*key).agg(F.max_by(F.struct(*measures), F.col("id")).alias("_s"))
    months = stored.select("settlement_year", "settlement_month").distinct()
    fresh_in = fresh.join(months, ["settlement_year", "settlement_month"], "left_semi").select(
        *key, F.struct(*measures).alias("_f")
    )
    both = latest.join(fresh_in, key, "full")
    changed = F.lit(False)
    for m in measures:
        changed = changed | ~F.col("_s." + m).eqNullSafe(F.col("_f." + m))
    status = (
        F.when(F.col("_s").isNull(), F.lit("added"))
        .when(F.col("_f").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return both.select(
        *key,
        status.alias("status"),
        F.col("_s.courier_reward_sum").alias("stored_reward"),
        F.col("_f.courier_reward_sum").alias("fresh_reward"),
    ).where(F.col("status").isNotNull())


def delivery_trace(delivery_feed: DataFrame, parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """What became of every feed position: seq, outcome, kept_seq and, for a fact,
    the month in which it is paid. ``parsed`` are the staged deliveries and
    ``resolved`` the delivery dimension with the keys it found."""
    kept = resolved.select(
        F.col("delivery_id").alias("_delivery"), F.col("id").alias("_kept"), "order_ts", X.is_resolved().alias("_fact")
    )
    staged = parsed.select(
        F.col("order_id").alias("_order"), F.col("id").alias("_staged"), F.when(F.col("delivery_ok"), F.col("delivery_id")).alias("_id")
    ).join(kept, F.col("_id") == F.col("_delivery"), "left")
    rows = S.classify(delivery_feed, DELIVERY_KEY).select("seq", "object_key").dropDuplicates(["seq"])
    outcome = (
        F.when(F.col("object_key").isNull(), "unstageable")
        .when(F.col("seq") != F.col("_staged"), "order_repeated")
        .when(F.col("_id").isNull(), "delivery_invalid")
        .when(F.col("seq") != F.col("_kept"), "delivery_repeated")
        .when(F.col("_fact"), "fact")
        .otherwise("held")
    )
    traced = rows.join(staged, F.col("object_key") == F.col("_order"), "left").withColumn("outcome", outcome)
    paid = F.when(F.col("outcome") == "fact", F.col("order_ts"))
    return traced.select(
        "seq",
        "outcome",
        F.when(F.col("outcome") == "order_repeated", F.col("_staged"))
        .when(F.col("outcome") == "delivery_repeated", F.col("_kept"))
        .alias("kept_seq"),
        C.settlement_year(paid).alias("settlement_year"),
        C.settlement_month(paid).alias("settlement_month"),
    )
