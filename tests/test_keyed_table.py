"""Appends to tables that lie in buckets by their key. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from parcelbook.operators.incremental import MAX_LISTED_KEYS, absent_keys
from parcelbook.plans.keyed_table import KeyedTable
from parcelbook.plans.warehouse import Warehouse
from parcelbook.schemas import ADDRESSES

from helpers import delivery, feed, sorted_rows


def addresses(spark, first, last):
    return spark.range(first, last).select("id", F.concat(F.lit("д'Арк, "), "id").alias("address"))


@pytest.fixture
def table(spark, scratch):
    table = KeyedTable(spark, scratch + "/it's kept", ADDRESSES, "address", 16)
    table.append(table.dealt(addresses(spark, 0, 3000)))
    return table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [3, MAX_LISTED_KEYS + 1, 2500])
def test_an_append_moves_no_stored_row(spark, table, size):
    batch = addresses(spark, 2999, 2999 + size)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the stored table were large
    try:
        fresh = absent_keys(batch, table.read(), "address", size, max_broadcast_keys=2000)
        stored_side = plan(fresh).split("LeftAnti")[1].split("\n   +- Sort")[1].split("BroadcastExchange")[0]
        assert "FileScan" in stored_side and "Exchange" not in stored_side
        assert fresh.count() == size - 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    buckets = int(stored_side.split("SelectedBucketsCount: ")[1].split(" ")[0])
    assert buckets <= size if size < 16 else buckets == 16


def test_a_warehouse_keeps_its_number_of_buckets(spark, scratch):
    rows = [delivery(f"o{i}", address=None if i % 5 == 0 else f"ул. {i % 7}") for i in range(40)]
    first = Warehouse(spark, scratch + "/wh", key_buckets=3)
    first.stage_batch(feed(spark, rows[:30]), "deliveries")
    again = Warehouse(spark, scratch + "/wh", key_buckets=5)
    again.stage_batch(feed(spark, rows), "deliveries")
    assert again.key_buckets == 3
    again.star_schema_load()
    again.stage_batch(feed(spark, rows), "deliveries")
    assert sorted_rows(again.read("stg_deliveries"), "id") == [(i,) for i in range(1, 41)]
    assert again.read("addresses").count() == 7
