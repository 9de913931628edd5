"""Audits: payload validation, stored-ledger constraints and arithmetic,
feed profiles. Each returns findings only; an empty result means the check
holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.functions import json_fields as J
from parcelbook.functions import tariff as T
from parcelbook.functions.money import to_money
from parcelbook.schemas import COURIER_FIELDS, DELIVERY_FIELDS, LEDGER_KEY

UNPARSABLE = "unparsable"

_TEXT_FIELDS = ["order_id", "delivery_id", "courier_id", "address"]
_TIMESTAMP_FIELDS = ["order_ts", "delivery_ts"]
_MONEY_FIELDS = ["sum", "tip_sum"]


def _faults(feed: DataFrame, checks: dict[str, F.Column], key_name: str, key_field: str) -> DataFrame:
    parsed = J.with_parsed(feed.select("seq", "payload"), "payload")
    v = F.col("_v")
    is_obj = J.is_object(F.col("payload"), v)
    found = F.array_sort(F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()])))
    errors = F.when(~is_obj, F.array(F.lit(UNPARSABLE))).otherwise(found)
    out = parsed.select("seq", F.when(is_obj, J.text(v, key_field)).alias(key_name), errors.alias("errors"))
    return out.where(F.size("errors") > 0).dropDuplicates(["seq"])


def validate_delivery_payloads(feed: DataFrame) -> DataFrame:
    """One row per failing seq: seq, order_key, errors (sorted)."""
    v = F.col("_v")
    checks = {}
    for name in _TEXT_FIELDS:
        checks[name] = J.text(v, name).isNull()
    for name in _TIMESTAMP_FIELDS:
        checks[name] = J.timestamp(v, name).isNull()
    checks["rate"] = J.whole_number(v, "rate").isNull()
    for name in _MONEY_FIELDS:
        checks[name] = J.decimal(v, name).isNull()
    return _faults(feed, checks, "order_key", "order_id")


def validate_courier_payloads(feed: DataFrame) -> DataFrame:
    """One row per failing seq: seq, courier_key, errors (sorted)."""
    v = F.col("_v")
    checks = {"_id": J.text(v, "_id").isNull(), "name": J.text(v, "name").isNull()}
    return _faults(feed, checks, "courier_key", "_id")


def foreign_key_check(ledger: DataFrame, couriers: DataFrame) -> DataFrame:
    """Ledger rows whose courier_id is no courier-dimension id."""
    ids = couriers.select(F.col("id").alias("_cid"))
    return ledger.join(ids, ledger["courier_id"] == ids["_cid"], "left_anti").select(
        "id", "courier_id", "settlement_year", "settlement_month"
    )


def key_constraint_check(ledger: DataFrame) -> DataFrame:
    """Duplicate (courier, year, month) keys and per-column null counts."""
    dups = (
        ledger.groupBy(*LEDGER_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("duplicate_key").alias("check"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("courier_id").cast("bigint"),
            F.col("settlement_year").cast("int"),
            F.col("settlement_month").cast("int"),
            F.col("rows").cast("bigint"),
        )
    )
    counts = ledger.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ledger.columns])
    nulls = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in ledger.columns])
        ).alias("_n")
    ).where(F.col("_n.rows") > 0)
    nulls = nulls.select(
        F.lit("null").alias("check"),
        F.col("_n.column_name").alias("column_name"),
        F.lit(None).cast("bigint").alias("courier_id"),
        F.lit(None).cast("int").alias("settlement_year"),
        F.lit(None).cast("int").alias("settlement_month"),
        F.col("_n.rows").cast("bigint").alias("rows"),
    )
    return dups.unionByName(nulls)


def ledger_arithmetic_check(ledger: DataFrame, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """Stored rows whose fee, payout or reward does not follow from their own
    stored count, total, mean rating and tips."""
    total, count, r = F.col("orders_total_sum"), F.col("orders_count"), F.col("rate_avg")
    tier = F.lit(1)
    for i, t in enumerate(tariff[1:], start=2):
        tier = F.when(r >= F.lit(t.lower_bound), F.lit(i)).otherwise(tier)
    pay = T.payout(tier, total, count, tariff)
    out = ledger.select(
        "id",
        "order_processing_fee",
        "courier_order_sum",
        "courier_reward_sum",
        to_money(T.processing_fee(total)).alias("expected_fee"),
        to_money(pay).alias("expected_order_sum"),
        to_money(T.reward(pay, F.col("courier_tips_sum"))).alias("expected_reward"),
    )
    differs = (
        ~F.col("expected_fee").eqNullSafe(F.col("order_processing_fee"))
        | ~F.col("expected_order_sum").eqNullSafe(F.col("courier_order_sum"))
        | ~F.col("expected_reward").eqNullSafe(F.col("courier_reward_sum"))
    )
    return out.where(differs).select("id", "expected_fee", "expected_order_sum", "expected_reward")


def payload_fields(feed: DataFrame, feed_name: str, known: list[str]) -> DataFrame:
    """Per top-level field of parsable payloads (one per seq): present, nulls, known."""
    objs = (
        J.with_parsed(feed.select("seq", "payload"), "payload")
        .where(J.is_object(F.col("payload"), F.col("_v")))
        .select("seq", F.from_json("payload", "map<string,string>").alias("_m"))
    )
    entries = objs.select("seq", F.explode("_m").alias("field", "value")).dropDuplicates(["seq", "field"])
    return entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.col("value").isNull()).alias("nulls")
    ).select(
        F.lit(feed_name).alias("feed"),
        "field",
        F.col("present").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("field").isin(known).alias("known"),
    )


def payload_schema_drift(courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    return payload_fields(courier_feed, "couriers", COURIER_FIELDS).unionByName(
        payload_fields(delivery_feed, "deliveries", DELIVERY_FIELDS)
    )


def duplicate_positions(feed: DataFrame, feed_name: str) -> DataFrame:
    """Positions landed more than once: copies and whether all payloads are
    byte-identical (min = max, so the check aggregates partially)."""
    return (
        feed.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("payload").alias("_lo"), F.max("payload").alias("_hi"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(feed_name).alias("feed"),
            "seq",
            F.col("copies").cast("bigint"),
            (F.col("_lo") == F.col("_hi")).alias("same_payload"),
        )
    )


def feed_duplicate_pages(courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    return duplicate_positions(courier_feed, "couriers").unionByName(duplicate_positions(delivery_feed, "deliveries"))


def fact_foreign_keys(facts: DataFrame, orders: DataFrame, couriers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Facts whose order, courier or address id has no dimension row: one
    finding per fact and key (id, key_name, key_value). One anti join per
    key, each reading only the fact id and that key column."""
    findings = None
    for key_name, dim in (("order_id", orders), ("courier_id", couriers), ("address_id", addresses)):
        ids = dim.select(F.col("id").alias("_ref"))
        bad = facts.select("id", F.col(key_name).alias("key_value")).join(
            ids, F.col("key_value") == F.col("_ref"), "left_anti"
        )
        bad = bad.select("id", F.lit(key_name).alias("key_name"), "key_value")
        findings = bad if findings is None else findings.unionByName(bad)
    return findings

