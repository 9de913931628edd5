"""Physical plans: pushed filters, pruned columns and partitions, no
Python in the hot path, and audits that find planted faults."""

import datetime as dt
from decimal import Decimal
from hashlib import md5

import pytest

from parcelbook import jobs
from parcelbook.operators import dimensions as D
from parcelbook.operators import incremental as I
from parcelbook.operators import ledger as L
from parcelbook.operators import quality as Q
from parcelbook.operators import reports as R
from parcelbook.operators import staging as S
from parcelbook.plans.warehouse import Warehouse
from parcelbook.schemas import FACTS

from helpers import data_dir, delivery, feed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, tmp_path):
    facts = jobs.fct_deliveries(spark, data_dir("sf0.001"))
    path = str(tmp_path / "facts")
    facts.write.parquet(path)
    plan = _plan(L.month_filter(spark.read.parquet(path), 2023, 5))
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in plan


def test_monthly_stats_read_only_the_columns_they_use(spark, tmp_path):
    facts = jobs.fct_deliveries(spark, data_dir("sf0.001"))
    path = str(tmp_path / "facts")
    facts.write.partitionBy("rate").parquet(path)
    plan = _plan(L.courier_month_stats(spark.read.parquet(path).where("rate = 5")))
    assert "ReadSchema: struct<courier_id:bigint,order_ts:timestamp_ntz,sum:decimal(19,2),tip_sum:decimal(19,2)>" in plan
    assert "PartitionFilters: [isnotnull(rate" in plan


def test_ledger_plan_has_no_python(spark):
    star = jobs.star(spark, data_dir("sf0.001"))
    plan = _plan(L.ledger_backfill(star.facts, star.couriers))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_fact_key_audit_reports_planted_faults(spark):
    # Made-up facts: fact 2 names an unknown courier, fact 3 an unknown order and address.
    ts = dt.datetime(2023, 3, 1)
    facts = spark.createDataFrame(
        [(1, 1, 10, 100, ts, ts, 5, Decimal("1"), Decimal("0")),
         (2, 2, 99, 100, ts, ts, 5, Decimal("1"), Decimal("0")),
         (3, 7, 10, 700, ts, ts, 5, Decimal("1"), Decimal("0"))],
        FACTS,
    )
    orders = spark.createDataFrame([(1,), (2,)], "id bigint")
    couriers = spark.createDataFrame([(10,)], "id bigint")
    addresses = spark.createDataFrame([(100,)], "id bigint")
    found = sorted(tuple(r) for r in Q.fact_foreign_keys(facts, orders, couriers, addresses).collect())
    assert found == [(2, "courier_id", 99), (3, "address_id", 700), (3, "order_id", 7)]


def test_delivery_dimension_shuffles_only_its_columns(spark, tmp_path):
    S.parse_deliveries(S.stage_deliveries(feed(spark, [delivery("o1")]))).write.parquet(str(tmp_path / "parsed"))
    plan = _plan(D.dim_deliveries(spark.read.parquet(str(tmp_path / "parsed"))))
    assert "address" not in plan and "courier_id" not in plan


@pytest.fixture
def large_feeds(spark, tmp_path):
    """A folder with two feeds of made-up rows, both too large to be broadcast."""
    ids = [md5(str(i).encode()).hexdigest() for i in range(3000)]
    feed(spark, [{"_id": i, "name": i} for i in ids]).coalesce(1).write.parquet(str(tmp_path / "courier_feed.parquet"))
    deliveries = feed(spark, [delivery(i, courier_id=i, address=i) for i in ids])
    deliveries.coalesce(1).write.parquet(str(tmp_path / "delivery_feed.parquet"))
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in limits}
    for name in limits:
        spark.conf.set(name, "20000")
    yield str(tmp_path)
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_order_deliveries,
        jobs.approx_hot_addresses,
        jobs.courier_late_arrival,
        jobs.resolve_fact_keys,
    ],
)
def test_large_feeds_are_not_broadcast(spark, large_feeds, job):
    assert "BroadcastExchange" not in _plan(job(spark, large_feeds))


def test_stored_texts_are_compressed_with_zstd(spark, tmp_path):
    Warehouse(spark, str(tmp_path), key_buckets=2).stage_batch(feed(spark, [delivery("o1")]), "deliveries")
    files = [f.name for f in (tmp_path / "stg_deliveries").glob("*.parquet")]
    assert files and all(".zstd." in name for name in files)


def test_new_keys_are_found_with_one_shuffle_of_the_payloads(spark, large_feeds):
    new = I.batch_new_keys(spark.read.parquet(f"{large_feeds}/delivery_feed.parquet"), dt.datetime(2023, 1, 2))
    plan = _plan(new)
    assert "hashpartitioning(seq" not in plan and "SortMergeJoin" not in plan
    assert new.count() == 3000 - 24 * 60  # one row landed per minute


def test_hot_addresses_read_the_facts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    facts = spark.createDataFrame(spark.sparkContext.parallelize([(1,)] * 9 + [(2,)], 2).map(counted), "address_id bigint")
    addresses = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, address string")
    found = R.hot_addresses(facts, addresses, share=0.5).collect()
    assert [tuple(r) for r in found] == [(1, "a", 9.0)]
    assert read.value == 10
