"""Landing: one staging row per source key, first arrival wins.

A feed row is stageable when its payload parses as a JSON object whose key
field is a non-null JSON string. Other rows are quarantined with a reason.
Among stageable rows the lowest ``seq`` per key wins, both within a batch
and (see ``incremental.absent_keys``) against what is already stored.
The payload is kept as landed; it equals the source object as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.functions import json_fields as J
from parcelbook.operators.keys import first_per_key
from parcelbook.schemas import COURIER_KEY, DELIVERY_KEY

UNPARSABLE = "unparsable"
MISSING_KEY = "missing_key"


def classify(feed: DataFrame, key_field: str) -> DataFrame:
    """Feed rows with their staging key and a quarantine reason (null when
    stageable). Columns: seq, fetched_at, payload, object_key, reason."""
    parsed = J.with_parsed(feed.select("seq", "fetched_at", "payload"), "payload")
    v = F.col("_v")
    is_obj = J.is_object(F.col("payload"), v)
    key = J.text(v, key_field)
    fields = {
        "object_key": F.when(is_obj, key),
        "reason": F.when(~is_obj, F.lit(UNPARSABLE)).when(key.isNull(), F.lit(MISSING_KEY)),
    }
    return J.select_fields(parsed, ["seq", "fetched_at", "payload"], fields)


def stage(feed: DataFrame, key_field: str) -> DataFrame:
    """Staged rows: id (= seq), object_key, object_value, fetched_at."""
    stageable = classify(feed, key_field).where(F.col("reason").isNull())
    first = first_per_key(
        stageable.select(F.col("seq").alias("id"), "object_key", F.col("payload").alias("object_value"), "fetched_at"),
        "object_key",
        "id",
    )
    return first.select("id", "object_key", "object_value", "fetched_at")


def quarantine(feed: DataFrame, key_field: str) -> DataFrame:
    """Rows that cannot be staged: seq, reason, payload (one per seq)."""
    bad = classify(feed, key_field).where(F.col("reason").isNotNull())
    return bad.select("seq", "reason", "payload").dropDuplicates(["seq"])


def stage_couriers(feed: DataFrame) -> DataFrame:
    return stage(feed, COURIER_KEY)


def stage_deliveries(feed: DataFrame) -> DataFrame:
    return stage(feed, DELIVERY_KEY)


def parse_deliveries(staged: DataFrame) -> DataFrame:
    """Type every field of staged delivery payloads (one parse per row).

    A missing, null or ill-typed field is null: order_ts and delivery_ts
    must be 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six
    digits; rate a whole number (5, 5.0 or "5"; 4.7 is rejected); sum and
    tip_sum numbers or numeric text, kept as exact DECIMAL(19,2).
    Adds ``order_ok`` and ``delivery_ok``: whether the row is valid for the
    order and the delivery dimension.
    """
    extra = [c for c in staged.columns if c not in ("id", "object_key", "object_value")]
    v = F.col("_v")
    parsed = J.with_parsed(staged.select("id", "object_key", "object_value", *extra), "object_value")
    fields = {
        "order_id": F.col("object_key"),
        "order_ts": J.timestamp(v, "order_ts"),
        "delivery_id": J.text(v, "delivery_id"),
        "courier_id": J.text(v, "courier_id"),
        "address": J.text(v, "address"),
        "delivery_ts": J.timestamp(v, "delivery_ts"),
        "rate": J.whole_number(v, "rate"),
        "sum": J.decimal(v, "sum"),
        "tip_sum": J.decimal(v, "tip_sum"),
    }
    typed = J.select_fields(parsed, ["id", *extra], fields)
    return typed.withColumns(
        {
            "order_ok": F.col("order_ts").isNotNull() & F.col("sum").isNotNull(),
            "delivery_ok": F.col("delivery_id").isNotNull()
            & F.col("delivery_ts").isNotNull()
            & F.col("rate").isNotNull()
            & F.col("tip_sum").isNotNull(),
        }
    )


PARSED_COLUMNS = [
    "id",
    "order_id",
    "order_ts",
    "delivery_id",
    "courier_id",
    "address",
    "delivery_ts",
    "rate",
    "sum",
    "tip_sum",
]
