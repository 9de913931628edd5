"""Settlements that see only what had arrived, against a settlement of its own for each month.

All payloads here are made up for the tests."""

import datetime as dt
import json
import random
import uuid

from pyspark.sql import functions as F

from helpers import delivery, sorted_rows
from parcelbook.functions import calendar as C
from parcelbook.operators import ledger as L
from parcelbook.operators.star import StarSchema
from parcelbook.plans.periodic import pay, settle_on_time
from parcelbook.plans.warehouse import Warehouse
from parcelbook.schemas import FEED

RUNS = [dt.datetime(2022 + m // 12, m % 12 + 1, 10, 2, 30) for m in range(10, 17)]


def made_up_feeds(spark, seed):
    """Few keys and scattered arrival times, so that rows replace, block and release each other."""
    chance = random.Random(seed)

    def arrival(since):
        soon = since + dt.timedelta(hours=chance.randrange(300))
        return chance.choice([soon, soon, soon + dt.timedelta(days=chance.randrange(90)), *RUNS[:3], RUNS[1] + dt.timedelta(microseconds=1)])

    first = dt.datetime(2022, 9, 20)
    people = [{"_id": f"c{chance.randrange(4)}", "name": chance.choice(["Анна", "Борис", "Вера", None])} for _ in range(12)]
    couriers = [(i, arrival(first), json.dumps(p)) for i, p in enumerate(people, 1)]
    deliveries = []
    for i in range(1, 160):
        order_ts = first + dt.timedelta(hours=chance.randrange(24 * 130))
        row = delivery(f"o{chance.randrange(90)}", courier_id=f"c{chance.randrange(4)}", delivery_id=f"d{chance.randrange(70)}", order_ts=f"{order_ts}",
                       rate=chance.choice([3, 4, 5, 5, 5, 4.7]), total=chance.randrange(1, 5000), tip=chance.randrange(90), address=chance.choice(["A", "B", "B", "C", None]))
        deliveries += [(i, arrival(order_ts), json.dumps(row))] * chance.choice([1, 1, 2])
    return spark.createDataFrame(couriers, FEED), spark.createDataFrame(deliveries, FEED)


def as_of(feed, time):
    return feed.where(F.col("fetched_at") <= C.ts_literal(time))


def test_one_pass_equals_a_run_for_each_month(spark, scratch):
    feeds = made_up_feeds(spark, 1)
    settled, payments, paid = [], [], {}
    for run, month in zip(RUNS, C.months_between(L.FIRST_MONTH, (2023, 4))):
        star = StarSchema(*(as_of(f, run) for f in feeds))
        rows = L.ledger_backfill(star.facts, star.couriers, last=month).collect()
        settled += [r for r in rows if (r.settlement_year, r.settlement_month) == month]
        keys = dict(star.couriers.select("id", "courier_id").collect())
        due = {(keys[r.courier_id], r.settlement_year, r.settlement_month): r.courier_reward_sum for r in rows}
        for key in due.keys() | paid.keys():
            now, before = due.get(key, 0), paid.get(key, 0)
            payments += [(run, *key, now, before, now - before)] if now != before else []
            paid[key] = now

    name = f"settled-{uuid.uuid4().hex}"
    settle_on_time(Warehouse.named(spark, name), *feeds)
    assert sorted_rows(Warehouse.named(spark, name).ledger()) == sorted(map(tuple, settled)) and len(settled) > 5

    wh = Warehouse(spark, scratch + "/paid")
    early = [as_of(f, RUNS[2]) for f in feeds]
    first = sorted_rows(pay(wh, *early))
    assert first == sorted(p for p in payments if p[0] <= RUNS[2])
    assert sorted_rows(pay(wh, *early)) == first
    assert sorted_rows(pay(wh, *feeds)) == sorted(payments) and any(p[-1] < 0 for p in payments)


def test_a_month_whose_settlement_saw_nothing_is_cleared(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    couriers = spark.createDataFrame([(1, dt.datetime(2022, 10, 1), '{"_id": "c1", "name": "Анна"}')], FEED)
    rows = [json.dumps(delivery(f"o{m}", order_ts=f"2022-{m}-05 10:00:00")) for m in (10, 11, 12)]
    on_time = [(i, dt.datetime(2022, 10 + i, 6), r) for i, r in enumerate(rows)]
    settle_on_time(wh, couriers, spark.createDataFrame(on_time, FEED))
    assert sorted_rows(wh.ledger(), "settlement_month") == [(10,), (11,), (12,)]
    late = [on_time[0], (1, dt.datetime(2023, 1, 2), rows[1]), on_time[2]]
    settle_on_time(wh, couriers, spark.createDataFrame(late, FEED))
    assert sorted_rows(wh.ledger(), "settlement_month") == [(10,), (12,)]
