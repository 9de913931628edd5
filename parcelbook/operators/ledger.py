"""Monthly courier settlement.

A courier-month is settled from the facts ordered in that month (by order
time; delivery time plays no part). Counts and sums are exact; the tier is
chosen from the unrounded mean rating; fee, payout and reward are computed
unrounded and each output is rounded once, last, half away from zero.

Settling a range of months is one grouped aggregation over all of them, so
a backfill scans the facts once; its rows equal settling each month alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.functions import calendar as C
from parcelbook.functions import tariff as T
from parcelbook.functions.money import dec, mean_rounded, to_money

MonthT = tuple[int, int]
FIRST_MONTH: MonthT = (2022, 10)


def month_filter(facts: DataFrame, year: int, month: int) -> DataFrame:
    """Facts whose order time lies in the month (a pushed-down range)."""
    return facts.where(C.in_month(F.col("order_ts"), year, month))


def with_period(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            "settlement_year": C.settlement_year(F.col("order_ts")),
            "settlement_month": C.settlement_month(F.col("order_ts")),
        }
    )


def courier_month_stats(facts: DataFrame, *more: F.Column) -> DataFrame:
    """Per courier and order month: orders_count, orders_total_sum, rate_sum,
    courier_tips_sum, and any ``more`` aggregates. Partially aggregated before the shuffle, so a courier
    with a large share of the deliveries does not overload one task."""
    return (
        with_period(facts)
        .groupBy("courier_id", "settlement_year", "settlement_month")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sum").alias("orders_total_sum"),
            F.sum("rate").cast("bigint").alias("rate_sum"),
            F.sum("tip_sum").alias("courier_tips_sum"),
            *more,
        )
    )


def settle(stats: DataFrame, couriers: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """Ledger rows from courier-month stats and the courier dimension."""
    names = couriers.select(F.col("id").alias("_cid"), F.col("name").alias("courier_name"))
    s = stats.join(names, stats["courier_id"] == names["_cid"], "left").drop("_cid")
    total, count, rate_sum = F.col("orders_total_sum"), F.col("orders_count"), F.col("rate_sum")
    tier = T.tier_number(rate_sum, count, tariff)
    pay = T.payout(tier, total, count, tariff)
    return s.select(
        "courier_id",
        "courier_name",
        "settlement_year",
        "settlement_month",
        count.cast("bigint").alias("orders_count"),
        to_money(total).alias("orders_total_sum"),
        mean_rounded(rate_sum, count).alias("rate_avg"),
        to_money(T.processing_fee(total)).alias("order_processing_fee"),
        to_money(pay).alias("courier_order_sum"),
        to_money(F.col("courier_tips_sum")).alias("courier_tips_sum"),
        to_money(T.reward(pay, F.col("courier_tips_sum"))).alias("courier_reward_sum"),
    )


def payout_statement(stats: DataFrame, couriers: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """Per courier-month, how the payout was reached: the exact rating sum,
    the tier, its share and per-order minimum, which of the two paid
    ('share' or 'minimum'; 'minimum' on a tie), and the settled amounts."""
    ledger = settle(stats, couriers, tariff)
    tier = T.tier_number(F.col("rate_sum"), F.col("orders_count"), tariff)
    rules = stats.select(
        "courier_id",
        "settlement_year",
        "settlement_month",
        F.col("rate_sum"),
        tier.alias("tier"),
        T.tier_share(tier, tariff).cast("decimal(9,4)").alias("share"),
        T.tier_minimum(tier, tariff).cast("decimal(19,2)").alias("minimum_per_order"),
        F.when(T.on_minimum(tier, F.col("orders_total_sum"), F.col("orders_count"), tariff), F.lit("minimum"))
        .otherwise(F.lit("share"))
        .alias("paid_by"),
    )
    return ledger.join(rules, ["courier_id", "settlement_year", "settlement_month"]).select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count", "orders_total_sum",
        "rate_sum", "rate_avg", "tier", "share", "minimum_per_order", "paid_by", "courier_order_sum",
        "courier_tips_sum", "courier_reward_sum",
    )


def statement_lines(facts: DataFrame, couriers: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """Each fact beside its courier's payout of the month and the rule that gave it.
    ``facts`` carry order_key and address, the source texts, as well."""
    rules = payout_statement(courier_month_stats(facts), couriers, tariff).select(
        "courier_id",
        "settlement_year",
        "settlement_month",
        "courier_name",
        "orders_count",
        "courier_order_sum",
        to_money(F.col("share")).alias("payout_share"),
        F.col("minimum_per_order").alias("order_minimum"),
    )
    return with_period(facts).join(rules, ["courier_id", "settlement_year", "settlement_month"]).select(
        "id", "courier_id", "courier_name", "settlement_year", "settlement_month", "order_key", "order_ts",
        "delivery_ts", "address", "rate", "sum", "tip_sum", "payout_share", "order_minimum", "orders_count",
        "courier_order_sum",
    )


def payout_rule_gap(facts: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """What each courier-month would gain if the minimum held for every order
    rather than for the month's total. The tier is known only after the month is
    added up, so the orders are added up under every tier, in the same pass."""
    by_tier = [
        F.sum(F.greatest(dec(t.share) * F.col("sum"), dec(t.minimum))).alias(f"_tier_{i}")
        for i, t in enumerate(tariff, start=1)
    ]
    tier = T.tier_number(F.col("rate_sum"), F.col("orders_count"), tariff)
    paid = T.payout(tier, F.col("orders_total_sum"), F.col("orders_count"), tariff)
    per_order = F.element_at(F.array(*[F.col(f"_tier_{i}") for i in range(1, len(tariff) + 1)]), tier)
    return courier_month_stats(facts, *by_tier).select(
        "courier_id",
        "settlement_year",
        "settlement_month",
        "orders_count",
        to_money(paid).alias("courier_order_sum"),
        to_money(per_order).alias("per_order_sum"),
        to_money(per_order - paid).alias("gap"),
    )


def courier_ledger(facts: DataFrame, couriers: DataFrame, year: int, month: int, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """One month's settlement: one row per courier with a fact ordered in it."""
    return settle(courier_month_stats(month_filter(facts, year, month)), couriers, tariff)


def ledger_backfill(
    facts: DataFrame,
    couriers: DataFrame,
    first: MonthT = FIRST_MONTH,
    last: MonthT | None = None,
    tariff=T.DEFAULT_TARIFF,
) -> DataFrame:
    """Every month from ``first`` to ``last`` (inclusive; open-ended if None)."""
    ts = F.col("order_ts")
    cond = ts >= C.ts_literal(C.month_start(*first))
    if last is not None:
        cond = cond & (ts < C.ts_literal(C.month_start(*C.next_month(*last))))
    return settle(courier_month_stats(facts.where(cond)), couriers, tariff)


def all_months(facts: DataFrame, couriers: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """The ledger for every month that has facts."""
    return settle(courier_month_stats(facts), couriers, tariff)


def delivery_month_window(facts: DataFrame) -> DataFrame:
    """Every fact beside its courier's figures for the same order month.

    The figures are aggregated per courier-month first and joined back,
    rather than computed as an unordered window: the aggregation is
    combined on the map side, while a window would shuffle every fact of a
    busy courier to one task."""
    stats = courier_month_stats(facts)
    keyed = with_period(facts).select("id", "courier_id", "settlement_year", "settlement_month")
    joined = keyed.join(stats, ["courier_id", "settlement_year", "settlement_month"], "left")
    return joined.select(
        "id",
        "courier_id",
        "settlement_year",
        "settlement_month",
        "orders_count",
        to_money(F.col("orders_total_sum")).alias("orders_total_sum"),
        mean_rounded(F.col("rate_sum"), F.col("orders_count")).alias("rate_avg"),
        to_money(F.col("courier_tips_sum")).alias("courier_tips_sum"),
    )


def fact_with_courier(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    names = couriers.select(F.col("id").alias("_cid"), F.col("name").alias("courier_name"))
    j = facts.join(names, facts["courier_id"] == names["_cid"], "left")
    return j.select("id", "courier_id", "courier_name", "order_ts", "sum", "rate", "tip_sum")


def in_latest_month(df: DataFrame) -> DataFrame:
    """Rows of the newest month present: ledger rows by settlement month, or
    facts by order month. The newest month is a one-row aggregate joined
    back on the month columns, so the input is computed in one plan."""
    periods = df if "settlement_year" in df.columns else with_period(df)
    newest = periods.agg(F.max(F.struct("settlement_year", "settlement_month")).alias("_m")).select(
        F.col("_m.settlement_year").alias("settlement_year"), F.col("_m.settlement_month").alias("settlement_month")
    )
    out = periods.join(F.broadcast(newest), ["settlement_year", "settlement_month"], "left_semi")
    return out.select(*df.columns)
