"""Landed feeds and warehouse tables stored as Parquet.

A feed is ``(seq BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING)``: the
position of each object in the source, when its page was landed, and the
object as JSON text. A page landed twice repeats its rows with the same
``seq``; such rows are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COURIER_FEED = "courier_feed"
DELIVERY_FEED = "delivery_feed"
SETTLED_LEDGER = "settled_ledger"
CURSOR_LOG = "cursor_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def courier_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COURIER_FEED)


def delivery_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERY_FEED)


def settled_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SETTLED_LEDGER)


def cursor_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CURSOR_LOG)
