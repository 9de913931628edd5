"""Incremental runs that write tables: replay, empty batch, stops between
data and cursor, late couriers, late orders and emptied months.

All payloads here are made up for the tests."""

import datetime as dt
import glob
import json
import uuid
from decimal import Decimal
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from parcelbook.plans.warehouse import FeedError, StopBeforeCursor, Warehouse

from helpers import delivery, feed, sorted_rows


@pytest.fixture
def wh(spark, scratch):
    return Warehouse(spark, scratch + "/wh", hot_share=0.2)


COURIERS = [{"_id": "c1", "name": "Анна"}, {"_id": "c2", "name": "Борис"}]
DELIVERIES = [
    delivery("o1", courier_id="c1", order_ts="2023-01-31 23:50:00.123456", delivery_ts="2023-02-01 00:20:00", rate=4, total=1000, tip=20),
    delivery("o2", courier_id="c2", order_ts="2023-02-03 10:00:00", rate=5, total=3000),
    delivery("o3", courier_id="c1", order_ts="2023-02-04 10:00:00", rate=3, total=500),
]


def test_full_run_then_replay_is_a_noop(spark, wh):
    cf, df = feed(spark, COURIERS), feed(spark, DELIVERIES)
    wh.run(cf, df)
    ledger = sorted_rows(wh.ledger(), "courier_id", "settlement_year", "settlement_month", "courier_reward_sum")
    assert ledger[0] == (1, 2023, 1, pytest.approx(169))
    assert len(ledger) == 3
    positions = wh.positions()
    changes = wh.replay_changes(cf, df).collect()
    assert all(r.rows_added == 0 and r.rows_removed == 0 for r in changes)
    assert wh.positions() == positions


@pytest.fixture
def uncompressed(spark):
    """Counts the row-wise copies, which Spark does not compress, in the session's checkpoint folder."""
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    return lambda: len(glob.glob(f"{folder}/**/rdd-*", recursive=True))


def test_a_run_writes_no_uncompressed_copies(spark, wh, uncompressed):
    before = uncompressed()
    wh.run(feed(spark, COURIERS[:1]), feed(spark, DELIVERIES))
    assert uncompressed() == before
    assert sorted_rows(wh.facts(), "id") == [(1,), (3,)]


def test_drained_facts_are_written_compressed(spark, wh, uncompressed):
    wh.staging_run(feed(spark, COURIERS[:1]), feed(spark, DELIVERIES))
    wh.star_schema_load(facts=False)
    before = uncompressed()
    wh.drain_facts(batch_size=1)
    assert uncompressed() == before
    assert sorted_rows(wh.facts(), "id") == [(1,)] and sorted_rows(wh.held_batch(), "id", "courier_key") == [(2, "c2")]


def test_replay_reports_added_and_removed_rows(spark, wh, uncompressed):
    wh.run(feed(spark, COURIERS), feed(spark, DELIVERIES[:2]))
    before = uncompressed()
    changes = wh.replay_changes(feed(spark, COURIERS), feed(spark, DELIVERIES)).collect()
    found = {r.table_name: (r.rows_added, r.rows_removed) for r in changes}
    assert found["fct_deliveries"] == (1, 0) and found["couriers"] == (0, 0)
    assert found["courier_ledger"] == (1, 0)
    assert uncompressed() == before


def test_stop_before_cursor_then_rerun_adds_no_duplicates(spark, wh):
    cf, df = feed(spark, COURIERS), feed(spark, DELIVERIES)
    with pytest.raises(StopBeforeCursor):
        wh.staging_run(cf, df, stop_before_cursor=True)
    assert wh.positions() == {}
    wh.staging_run(cf, df)
    with pytest.raises(StopBeforeCursor):
        wh.star_schema_load(stop_before_cursor=True)
    wh.star_schema_load()
    assert wh.read("stg_deliveries").count() == 3
    assert wh.facts().count() == 3
    assert wh.facts().select("id").distinct().count() == 3
    before = wh.read("cursors").count()
    wh.staging_run(cf, df)  # nothing new after the cursors
    assert wh.read("cursors").count() == before


def test_late_courier_is_held_then_released(spark, wh):
    deliveries = feed(spark, DELIVERIES)
    wh.run(feed(spark, COURIERS[:1]), deliveries)
    assert sorted_rows(wh.facts(), "id") == [(1,), (3,)]
    held = wh.held_report().collect()
    assert [(r.id, r.courier_key, r.courier_missing) for r in held] == [(2, "c2", True)]
    late = feed(spark, COURIERS[:1] + [(10, COURIERS[1])])
    wh.run(late, deliveries)
    assert sorted_rows(wh.facts(), "id") == [(1,), (2,), (3,)]
    assert wh.held_report().count() == 0
    months = sorted_rows(wh.ledger(), "courier_id", "settlement_month")
    assert (10, 2) in months  # the late courier's surrogate id is its position


def test_late_order_restates_its_month_only(spark, wh):
    cf = feed(spark, COURIERS)
    wh.run(cf, feed(spark, DELIVERIES))
    jan_before = wh.ledger().where("settlement_month = 1").collect()[0]
    feb_before = sorted_rows(wh.ledger().where("settlement_month = 2"))
    late = DELIVERIES + [delivery("o9", courier_id="c1", order_ts="2023-01-15 09:00:00", rate=5, total=2000)]
    wh.run(cf, feed(spark, late))
    jan_after = wh.ledger().where("settlement_month = 1").collect()[0]
    assert jan_after.orders_count == jan_before.orders_count + 1
    assert sorted_rows(wh.ledger().where("settlement_month = 2")) == feb_before


def test_emptied_month_is_cleared(spark, wh):
    wh.load_ledger(
        spark.createDataFrame(
            [(5, "x", 2022, 9, 1, *([Decimal("1.00")] * 6), dt.datetime(2022, 10, 10, 2, 30))],
            "courier_id bigint, courier_name string, settlement_year int, settlement_month int, orders_count bigint, "
            "orders_total_sum decimal(19,2), rate_avg decimal(19,2), order_processing_fee decimal(19,2), "
            "courier_order_sum decimal(19,2), courier_tips_sum decimal(19,2), courier_reward_sum decimal(19,2), "
            "settled_at timestamp_ntz",
        )
    )
    assert wh.ledger().count() == 1
    wh.settle_months([(2022, 9)])
    assert wh.ledger().where(F.col("settlement_year") == 2022).count() == 0


@pytest.mark.parametrize("stop", ["save_cursors", "settle_months", "overwrite_months"])
def test_a_stop_never_loses_ledger_months(spark, wh, monkeypatch, stop):
    cf, df = feed(spark, COURIERS), feed(spark, DELIVERIES)
    wh.staging_run(cf, df)
    with monkeypatch.context() as m, pytest.raises(StopBeforeCursor):

        def stopped(*args, **kwargs):
            raise StopBeforeCursor(stop)

        m.setattr(wh, stop, stopped)
        wh.run(cf, df)
    assert wh.facts().count() == 3 and wh.ledger().count() == 0
    wh.run(cf, df)
    assert wh.facts().count() == 3 and wh.ledger().count() == 3
    assert wh.unsettled_months() == []


def test_drained_facts_are_not_stored_twice(spark, wh, monkeypatch):
    wh.staging_run(feed(spark, COURIERS), feed(spark, DELIVERIES))
    wh.star_schema_load(facts=False)
    with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
        m.setattr(wh, "save_cursors", lambda *a: 1 / 0)
        wh.drain_facts(2)
    wh.drain_facts(2)
    assert sorted_rows(wh.facts(), "id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_facts_are_drained_batch_by_batch(spark, wh, size):
    couriers = {i: "c9" if i in (8, 9) else "c1" for i in range(1, 12)}  # no such courier
    wh.staging_run(feed(spark, COURIERS), feed(spark, [delivery(f"o{i}", courier_id=c) for i, c in couriers.items()]))
    wh.star_schema_load(facts=False)
    wh.drain_facts(size)
    ids, loaded, cursors = list(couriers), [], []
    while (batch := [i for i in ids if i > max(loaded, default=0)][:size]) and not any(couriers[i] == "c9" for i in batch):
        loaded += batch
        cursors.append(batch[-1])
    assert sorted_rows(wh.facts(), "id") == [(i,) for i in loaded]
    saved = wh.read("cursors").where("workflow_key = 'fct_deliveries_offset'").orderBy("id").collect()
    assert [int(json.loads(r.workflow_settings)[r.workflow_key]) for r in saved] == (cursors or [0])
    assert sorted_rows(wh.held_batch(), "id") == [(i,) for i in batch]
    assert sorted_rows(wh.blocked_report(), "id", "courier_missing") == [(i, True) for i in batch if i in (8, 9)]


def test_a_failed_feed_is_raised_after_the_other_is_loaded(spark, wh):
    with pytest.raises(FeedError, match="couriers"):
        wh.run(spark.range(3), feed(spark, DELIVERIES))
    assert wh.read("stg_deliveries").count() == 3


def test_rows_staged_late_at_a_lower_position_become_facts(spark, wh):
    rows = [(10 * i, d) for i, d in enumerate(DELIVERIES, 1)]
    wh.stage_batch(feed(spark, COURIERS[:1]), "couriers")
    wh.stage_batch(feed(spark, rows[1:]), "deliveries")
    wh.star_schema_load()
    assert sorted_rows(wh.facts(), "id") == [(30,)]
    wh.stage_batch(feed(spark, rows[:1]), "deliveries")
    wh.star_schema_load()
    assert sorted_rows(wh.facts(), "id") == [(10,), (30,)]
    assert [r.id for r in wh.held_report().collect()] == [20]



def test_a_stored_warehouse_is_continued_by_name(spark):
    first, later = feed(spark, DELIVERIES[1:], start_seq=2), feed(spark, DELIVERIES[:1])
    name = f"continued-{uuid.uuid4().hex}"  # a later session would find the same name again
    Warehouse.named(spark, name).run(feed(spark, COURIERS), first)
    wh = Warehouse.named(spark, name)
    report = wh.load_arrivals(feed(spark, []), later)  # a row landed late at a lower position
    assert report.touched_months == [(2023, 1)], report
    assert sorted_rows(wh.ledger_months(report.touched_months), "courier_id", "orders_count") == [(1, 1)]
    assert wh.ledger().count() == 3
    assert wh.load_arrivals(feed(spark, []), later).touched_months == []
    assert wh.ledger_months([]).count() == 0


def test_dimensions_report_the_staged_rows_they_reject(spark, wh):
    rows = [delivery("o1"), delivery("o2", address=None, total="abc"), delivery("o3", rate=4.7)]
    wh.stage_feed(feed(spark, rows), "deliveries")
    wh.star_schema_load(facts=False, dimensions=("addresses", "orders"))
    assert sorted_rows(wh.read("invalid_addresses")) == [(2, ["address"])]
    assert sorted_rows(wh.read("invalid_orders")) == [(2, ["sum"])]
    wh.star_schema_load(facts=False, dimensions=("deliveries",))
    assert sorted_rows(wh.read("invalid_deliveries")) == [(3, ["rate"])]
    assert wh.read("orders").count() == 2
