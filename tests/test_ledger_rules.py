"""Settlement arithmetic on hand-made courier-months (golden cases)."""

from decimal import Decimal as Dm

import pytest
from pyspark.sql import functions as F

from parcelbook.operators import ledger as L
from parcelbook.schemas import FACTS

# (orders as (count, rate, sum, tip)), then expected count, total, rate_avg,
# fee, payout, tips, reward.
GOLDEN = [
    ("tier 1 minimum", [(1, 3, "1000", "10"), (1, 4, "1200", "0")], 2, "2200.00", "3.50", "550.00", "200.00", "10.00", "209.50"),
    ("tier 1 share, minimum applies to the month", [(1, 3, "500", "0"), (1, 3, "5000", "0")], 2, "5500.00", "3.00", "1375.00", "275.00", "0.00", "275.00"),
    ("exactly 4, minimum", [(1, 4, "1000", "20")], 1, "1000.00", "4.00", "250.00", "150.00", "20.00", "169.00"),
    ("exactly 4, share", [(1, 4, "3000", "0")], 1, "3000.00", "4.00", "750.00", "210.00", "0.00", "210.00"),
    ("exactly 4.5, minimum", [(1, 4, "1000", "0"), (1, 5, "1000", "0")], 2, "2000.00", "4.50", "500.00", "350.00", "0.00", "350.00"),
    ("exactly 4.5, share", [(1, 4, "3000", "0"), (1, 5, "3000", "0")], 2, "6000.00", "4.50", "1500.00", "480.00", "0.00", "480.00"),
    ("exactly 4.9, minimum", [(9, 5, "1000", "0"), (1, 4, "1000", "0")], 10, "10000.00", "4.90", "2500.00", "2000.00", "0.00", "2000.00"),
    ("shows 4.90 but pays tier 3", [(43, 5, "1000", "0"), (5, 4, "1000", "0")], 48, "48000.00", "4.90", "12000.00", "8400.00", "0.00", "8400.00"),
    ("reward from the unrounded payout", [(1, 5, "2500.05", "0.10")], 1, "2500.05", "5.00", "625.01", "250.01", "0.10", "250.10"),
]


def _facts(spark, orders, courier=7, year=2023, month=3):
    import datetime as dt

    rows, fid = [], 1
    for count, rate, total, tip in orders:
        for _ in range(count):
            ts = dt.datetime(year, month, 15, 12, 0)
            rows.append((fid, fid, courier, 1, ts, ts, rate, Dm(total), Dm(tip)))
            fid += 1
    return spark.createDataFrame(rows, FACTS)


@pytest.mark.parametrize("case", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_ledger(spark, case):
    _, orders, count, total, avg, fee, payout, tips, reward = case
    couriers = spark.createDataFrame([(7, "x7", "Анна")], "id bigint, courier_id string, name string")
    row = L.courier_ledger(_facts(spark, orders), couriers, 2023, 3).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.courier_id, r.courier_name, r.settlement_year, r.settlement_month) == (7, "Анна", 2023, 3)
    assert r.orders_count == count
    assert (r.orders_total_sum, r.rate_avg, r.order_processing_fee) == (Dm(total), Dm(avg), Dm(fee))
    assert (r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum) == (Dm(payout), Dm(tips), Dm(reward))


def test_month_is_order_month_in_any_zone(spark):
    import datetime as dt

    couriers = spark.createDataFrame([(1, "c1", "Анна")], "id bigint, courier_id string, name string")
    ts = dt.datetime(2023, 1, 31, 23, 50)
    facts = spark.createDataFrame(
        [(1, 1, 1, 1, ts, ts + dt.timedelta(minutes=30), 4, Dm("1000"), Dm("20"))], FACTS
    )
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        jan = L.courier_ledger(facts, couriers, 2023, 1).collect()
        feb = L.courier_ledger(facts, couriers, 2023, 2).collect()
        assert len(jan) == 1 and not feb
        assert jan[0].courier_reward_sum == Dm("169.00")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_backfill_equals_union_of_months(spark):
    import datetime as dt

    couriers = spark.createDataFrame([(1, "c1", "A"), (2, "c2", "B")], "id bigint, courier_id string, name string")
    rows = []
    for i in range(60):
        ts = dt.datetime(2023, 1 + i % 4, 1 + i % 27, i % 24)
        rows.append((i + 1, i + 1, 1 + i % 2, 1, ts, ts, 1 + i % 5, Dm(f"{100 + i}.{i % 100:02d}"), Dm(i % 7)))
    facts = spark.createDataFrame(rows, FACTS)
    whole = L.ledger_backfill(facts, couriers, (2023, 1), (2023, 4))
    parts = None
    for m in range(1, 5):
        one = L.courier_ledger(facts, couriers, 2023, m)
        parts = one if parts is None else parts.unionByName(one)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert L.ledger_backfill(facts, couriers, (2023, 2), (2023, 3)).select("settlement_month").distinct().count() == 2


def test_window_form_matches_grouped_stats(spark):
    import datetime as dt

    rows = []
    for i in range(40):
        ts = dt.datetime(2023, 1 + i % 2, 3, 10)
        rows.append((i + 1, i + 1, 1 + i % 3, 1, ts, ts, 1 + i % 5, Dm("10.05"), Dm("1.01")))
    facts = spark.createDataFrame(rows, FACTS)
    win = L.delivery_month_window(facts)
    assert win.count() == 40
    stats = L.courier_month_stats(facts)
    per_month = win.select("courier_id", "settlement_year", "settlement_month", "orders_count").distinct()
    assert per_month.count() == stats.count()
    assert stats.agg(F.sum("orders_count")).first()[0] == 40
