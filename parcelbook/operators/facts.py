"""Delivery facts: each delivery with the surrogate ids of its order,
courier and address, and measures copied from the order and delivery.

A delivery whose order, courier or address does not resolve is held, not
emitted, and reported with what is missing; it is emitted by the first later
run where all three resolve.

The order dimension is keyed by the staging key, so the order row of a
staged delivery is that same staged row (same id): resolving the order is
the row's own validity as an order, which saves a fact-sized join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.operators import dimensions as D
from parcelbook.operators.joins import DEFAULT_HOT_SHARE, hot_keys_by_column, lookup
from parcelbook.operators.ranks import with_ranks
from parcelbook.plans.storage import stored

# Columns a fact candidate carries: the delivery-dimension row plus the keys
# and order measures of its staged row.
CANDIDATE_COLUMNS = [
    "id",
    "delivery_id",
    "delivery_ts",
    "rate",
    "tip_sum",
    "order_ok",
    "order_ts",
    "sum",
    "courier_id",
    "address",
]


def candidates(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Delivery-dimension rows with their staged row's keys and order fields
    (plus any ``keep`` columns of the staged row)."""
    return D.delivery_winners(parsed, [*CANDIDATE_COLUMNS, *(keep or [])])


def resolve(
    cands: DataFrame,
    couriers: DataFrame,
    addresses: DataFrame,
    hot_share: float | None = DEFAULT_HOT_SHARE,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Add order_ref, courier_ref and address_ref (null where unresolved).

    ``couriers``: (id, courier_id, ...); ``addresses``: (id, address).
    With ``hot_share`` set, couriers and addresses owning at least that share
    of the rows of ``hot_source`` (default: the candidates; any materialised
    superset with the same key columns will do, as the list only steers the
    join) are joined through a bounded broadcast.
    """
    source = cands if hot_source is None else hot_source
    hot = hot_keys_by_column(source, ["courier_id", "address"], hot_share) if hot_share else {}
    hot_c, hot_a = hot.get("courier_id"), hot.get("address")
    out = lookup(cands, couriers, "courier_id", "courier_id", "id", "courier_ref", hot_c)
    out = lookup(out, addresses, "address", "address", "id", "address_ref", hot_a)
    return out.withColumn("order_ref", F.when(F.col("order_ok"), F.col("id")))


def is_resolved() -> F.Column:
    return F.col("order_ref").isNotNull() & F.col("courier_ref").isNotNull() & F.col("address_ref").isNotNull()


def to_facts(resolved: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Resolved candidates as fact rows (plus any ``keep`` columns)."""
    return resolved.where(is_resolved()).select(
        "id",
        F.col("order_ref").alias("order_id"),
        F.col("courier_ref").alias("courier_id"),
        F.col("address_ref").alias("address_id"),
        "order_ts",
        "delivery_ts",
        "rate",
        "sum",
        "tip_sum",
        *(keep or []),
    )


def to_held(resolved: DataFrame) -> DataFrame:
    """Unresolved candidates with what each lacks."""
    return with_missing(resolved.where(~is_resolved()))


def with_missing(resolved: DataFrame) -> DataFrame:
    """Candidates with what each lacks, if anything."""
    return resolved.select(
        "id",
        "delivery_id",
        F.col("courier_id").alias("courier_key"),
        F.col("order_ref").isNull().alias("order_missing"),
        F.col("courier_ref").isNull().alias("courier_missing"),
        F.col("address_ref").isNull().alias("address_missing"),
    )


def missing_dimension_flag(resolved: DataFrame) -> DataFrame:
    """id, nodata = 1 when order, courier or address does not resolve."""
    return resolved.select("id", F.when(is_resolved(), F.lit(0)).otherwise(F.lit(1)).alias("nodata"))


def resolve_fact_keys(parsed: DataFrame, deliveries: DataFrame, couriers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every staged delivery with the ids of the delivery, order, courier and
    address rows its payload names, null where there is none."""
    out = lookup(parsed, deliveries, "delivery_id", "delivery_id", "id", "delivery_ref")
    hot = hot_keys_by_column(parsed, ["courier_id", "address"])
    out = lookup(out, couriers, "courier_id", "courier_id", "id", "courier_ref", hot["courier_id"])
    out = lookup(out, addresses, "address", "address", "id", "address_ref", hot["address"])
    return out.select(
        "id", "delivery_ref", F.when(F.col("order_ok"), F.col("id")).alias("order_ref"), "courier_ref", "address_ref"
    )


@dataclass
class Drain:
    """Batches of candidates in id order, up to the first that cannot be loaded."""

    facts: DataFrame
    ends: DataFrame  # (batch, id): the highest id of each loaded batch, batches counted from 1
    held: DataFrame  # the whole batch that stays back, resolved as it is


# What the facts and the report of a held batch need of a resolved candidate.
DRAINED_COLUMNS = [
    "id", "delivery_id", "courier_id", "order_ref", "courier_ref", "address_ref",
    "order_ts", "delivery_ts", "rate", "sum", "tip_sum",
]


def bounded_drain(resolved: DataFrame, batch_size: int = 1000) -> Drain:
    """Load facts the way a bounded-batch loader does: take the ``batch_size``
    lowest ids above the cursor; load the batch if every row resolves, else hold
    the whole batch and stop. Distributed ranks of the ids alone tell where each
    batch ends, so all batches are settled at once."""
    rows = stored(resolved.select(*DRAINED_COLUMNS), "drain", compression="zstd")
    batch = F.floor((F.col("rank") - 1) / int(batch_size)) + 1
    ends = with_ranks(rows.select("id"), "id").groupBy(batch.alias("batch")).agg(F.max("id").alias("id"))
    blocking = rows.where(~is_resolved()).agg(F.min("id")).first()[0]
    if blocking is None:
        return Drain(to_facts(rows), ends, rows.where(F.lit(False)))
    loaded = F.col("id") < blocking
    last, held_to = ends.agg(F.max(F.when(loaded, F.col("id"))), F.min(F.when(~loaded, F.col("id")))).first()
    is_loaded = F.lit(False) if last is None else F.col("id") <= last
    return Drain(to_facts(rows.where(is_loaded)), ends.where(loaded), rows.where(~is_loaded & (F.col("id") <= held_to)))
