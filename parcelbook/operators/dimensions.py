"""The four dimensions of the star schema, built from staged rows.

Every dimension row carries the staging id of the row it came from, so one
number is surrogate key, arrival order and load cursor. Business keys are
compared exactly: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.functions import json_fields as J
from parcelbook.operators.keys import first_per_key


def _errors(*checks: tuple[str, F.Column]) -> F.Column:
    """Sorted list of the names whose check failed."""
    return F.array_sort(F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks])))


def courier_rows(staged_couriers: DataFrame) -> DataFrame:
    """Staged couriers with the name typed: id, courier_id, name, and columns beyond those of staging."""
    v = F.col("_v")
    extra = [c for c in staged_couriers.columns if c not in ("id", "object_key", "object_value", "fetched_at")]
    parsed = J.with_parsed(staged_couriers.select("id", "object_key", "object_value", *extra), "object_value")
    rows = J.select_fields(parsed, ["id", *extra], {"courier_id": F.col("object_key"), "name": J.text(v, "name")})
    return rows.select("id", "courier_id", "name", *extra)


def dim_couriers(staged_couriers: DataFrame) -> DataFrame:
    """One row per staged courier whose name is a JSON string."""
    return courier_rows(staged_couriers).where(F.col("name").isNotNull())


def invalid_couriers(staged_couriers: DataFrame) -> DataFrame:
    """Staged couriers loaded nowhere: id, errors."""
    rows = courier_rows(staged_couriers)
    return rows.where(F.col("name").isNull()).select("id", F.array(F.lit("name")).alias("errors"))


def dim_addresses(parsed: DataFrame) -> DataFrame:
    """Each distinct address text with the lowest staging id carrying it.
    Rows invalid in other fields still contribute their address."""
    return (
        parsed.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.min("id").alias("id"))
        .select("id", "address")
    )


def skipped_addresses(parsed: DataFrame) -> DataFrame:
    """Staged rows without a usable address: id, errors."""
    return parsed.where(F.col("address").isNull()).select("id", F.array(F.lit("address")).alias("errors"))


def dim_orders(parsed: DataFrame) -> DataFrame:
    """One row per staged delivery valid as an order (order_id is unique
    because staging kept the first delivery of each order)."""
    return parsed.where("order_ok").select("id", "order_id", "order_ts", "sum")


def invalid_orders(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("order_ok")).select(
        "id", _errors(("order_ts", F.col("order_ts").isNull()), ("sum", F.col("sum").isNull())).alias("errors")
    )


def delivery_winners(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Valid delivery rows, one per delivery_id (the lowest staging id), with the
    given columns. Only these are shuffled."""
    return first_per_key(parsed.where("delivery_ok").select(*columns), "delivery_id", "id").select(*columns)


def dim_deliveries(parsed: DataFrame) -> DataFrame:
    return delivery_winners(parsed, ["id", "delivery_id", "delivery_ts", "rate", "tip_sum"])


def invalid_deliveries(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("delivery_ok")).select(
        "id",
        _errors(
            ("delivery_id", F.col("delivery_id").isNull()),
            ("delivery_ts", F.col("delivery_ts").isNull()),
            ("rate", F.col("rate").isNull()),
            ("tip_sum", F.col("tip_sum").isNull()),
        ).alias("errors"),
    )
