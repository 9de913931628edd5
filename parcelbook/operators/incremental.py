"""Incremental loading: cursors, scans after a cursor, idempotent appends.

A cursor is the highest source position a load has read. Saved cursors
form an append-only history ``(id, layer, workflow_key, workflow_settings,
saved_at)``; the current position of a load is its latest save, and the
position is the value stored under the load's own key in the settings JSON,
written either as text ("1000") or as a number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.operators import staging as S
from parcelbook.operators.ranks import with_ranks

STG = "stg"
DDS = "dds"
CDM = "cdm"
DELIVERIES_OFFSET = "deliveries_offset"
COURIERS_OFFSET = "couriers_offset"


def cursor_state(log: DataFrame) -> DataFrame:
    """Latest save per (layer, workflow_key): layer, workflow_key, position,
    saved_at, id."""
    latest = log.groupBy("layer", "workflow_key").agg(
        F.max_by(F.struct("id", "workflow_settings", "saved_at"), F.col("id")).alias("_s")
    )
    settings = F.from_json(F.col("_s.workflow_settings"), "map<string,string>")
    return latest.select(
        "layer",
        "workflow_key",
        F.element_at(settings, F.col("workflow_key")).try_cast("bigint").alias("position"),
        F.col("_s.saved_at").alias("saved_at"),
        F.col("_s.id").alias("id"),
    )


def position(log: DataFrame, layer: str, workflow_key: str) -> int:
    """Current position of one load, 0 when it was never saved."""
    row = (
        cursor_state(log.where((F.col("layer") == layer) & (F.col("workflow_key") == workflow_key)))
        .select("position")
        .first()
    )
    return int(row[0]) if row is not None and row[0] is not None else 0


def after_cursor(feed: DataFrame, cursor: int, column: str = "seq") -> DataFrame:
    """Rows strictly after the cursor; the filter is pushed to the scan."""
    return feed.where(F.col(column) > F.lit(int(cursor)))


def new_keys_only(batch: DataFrame, stored_keys: DataFrame, key: str = "object_key") -> DataFrame:
    """Batch rows whose key is not stored yet (reads only the stored key column).

    Tasks hash their part of the stored keys, so that the wider batch rows pass by unsorted."""
    known = stored_keys.select(F.col(key).alias("_k")).distinct().hint("shuffle_hash")
    return batch.join(known, F.col(key) == F.col("_k"), "left_anti")


# Up to this many keys of a batch are broadcast as 64-bit hashes (at most some
# 64 MB, however long the keys are) to filter the stored keys where they are
# read; larger batches use a shuffled anti join.
MAX_BROADCAST_KEYS = 2_000_000

# Up to this many keys are written into the filter itself, which then also tells
# Spark which buckets and row groups of the stored table can hold them.
MAX_LISTED_KEYS = 1_000


def absent_keys(
    batch: DataFrame,
    stored: DataFrame,
    key: str,
    batch_rows: int | None = None,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Batch rows whose ``key`` is not in ``stored`` (same column name).

    A stored table grows without bound while a run's batch is usually small.
    When the batch has at most ``max_broadcast_keys`` rows, the stored key
    column is first reduced to the batch's keys by a broadcast semi join on
    their hashes — a filter on each scan task, no shuffle of the stored side —
    and the exact anti join then runs against that small remainder. Larger batches anti-join
    the stored keys directly, a shuffled join that adaptive execution may
    split. ``batch_rows`` is an upper bound on the batch's rows known to the
    caller (such as the width of an id range); without it the batch keys
    are counted first, so the bound is always checked, never assumed. If the
    stored table is bucketed by ``key``, none of these ways shuffles it."""
    stored_keys = stored.select(F.col(key).alias("_k"))
    known = batch.where(F.col(key).isNotNull())
    hashes = known.select(F.xxhash64(key).alias("_h")).distinct()
    rows = batch_rows if batch_rows is not None else hashes.count()
    if rows <= min(MAX_LISTED_KEYS, max_broadcast_keys):
        stored_keys = stored_keys.where(F.col("_k").isin([r[0] for r in known.select(key).distinct().collect()]))
    elif rows <= max_broadcast_keys:
        stored_keys = stored_keys.join(F.broadcast(hashes), F.xxhash64("_k") == F.col("_h"), "left_semi")
    return batch.join(stored_keys.distinct(), F.col(key) == F.col("_k"), "left_anti")


def split_at(feed: DataFrame, t: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(rows fetched at or before t, rows fetched after t)."""
    lit = F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return feed.where(F.col("fetched_at") <= lit), feed.where(F.col("fetched_at") > lit)


def batch_new_keys(feed: DataFrame, t: dt.datetime, key_field: str = "order_id") -> DataFrame:
    """Stageable rows fetched after t (one per seq) whose key no row staged
    from the rows up to t carries: seq, order_id, payload."""
    before, after = split_at(feed, t)
    stored = S.stage(before, key_field)
    batch = S.classify(after, key_field).where(F.col("reason").isNull())
    # Copies of a row share its key: with the key named, they are dropped where the join has brought them.
    fresh = new_keys_only(batch, stored, "object_key").select("seq", "object_key", "payload").dropDuplicates(["object_key", "seq"])
    return fresh.withColumnRenamed("object_key", key_field)


def surrogate_keys(rows: DataFrame, order_col: str, stored_max: int = 0) -> DataFrame:
    """Give rows new ids: the numbers that follow ``stored_max``, in the order of ``order_col``."""
    ranked = with_ranks(rows, order_col, "_rank")
    return ranked.withColumn("id", F.col("_rank") + F.lit(int(stored_max))).drop("_rank")


def bounded_batch(staged: DataFrame, cursor: int = 0, n: int = 1000) -> DataFrame:
    """The n lowest ids above the cursor (a top-n read, bounded by n)."""
    return after_cursor(staged, cursor, "id").orderBy("id").limit(int(n))


def load_statistics(feed: DataFrame, key_field: str, feed_name: str) -> DataFrame:
    """rows_read, rows_rejected, rows_inserted, inserted_cursor,
    high_water_mark and position_read of one staging run from cursor 0."""
    classified = S.classify(feed, key_field)
    read = classified.groupBy(F.lit(feed_name).alias("feed")).agg(
        F.count_distinct("seq").alias("rows_read"),
        F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("seq"))).alias("rows_rejected"),
        F.max("seq").alias("position_read"),
    )
    staged = S.stage(feed, key_field).groupBy(F.lit(feed_name).alias("feed")).agg(
        F.count(F.lit(1)).alias("rows_inserted"), F.max("id").alias("high_water_mark")
    )
    return read.join(staged, "feed", "left").select(
        "feed",
        "rows_read",
        "rows_rejected",
        F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint").alias("inserted_cursor"),
        F.coalesce(F.col("high_water_mark"), F.lit(0)).cast("bigint").alias("high_water_mark"),
        F.coalesce(F.col("position_read"), F.lit(0)).cast("bigint").alias("position_read"),
    )
