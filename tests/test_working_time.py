"""Hours under way on a few orders made up for the tests."""

import datetime as dt

from parcelbook.operators.working_time import time_under_way

HOUR = 3_600_000_000
COLUMNS = "courier_id bigint, order_ts timestamp_ntz, delivery_ts timestamp_ntz"


def under_way(spark, *trips):
    rows = [(1, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in trips]
    return [tuple(r)[1:] for r in time_under_way(spark.createDataFrame(rows, COLUMNS)).orderBy("settlement_month").collect()]


def test_overlapping_orders_count_once(spark):
    trips = [("2023-03-05 12:00", "2023-03-05 13:00"), ("2023-03-05 12:30", "2023-03-05 13:30"), ("2023-03-05 13:30", "2023-03-05 14:00")]
    assert under_way(spark, *trips) == [(2023, 3, 2 * HOUR, 2)]
    assert under_way(spark, *trips, *trips) == [(2023, 3, 2 * HOUR, 4)]


def test_orders_that_outlast_days_and_months(spark):
    trips = [
        ("2023-03-11 23:00", "2023-03-12 03:30"),  # clocks change in New York, the tests' time zone
        ("2023-03-12 03:00", "2023-03-12 04:00"),
        ("2023-03-20 10:00", "2023-05-20 10:00:00.000001"),
        ("2023-04-01 00:00", "2023-04-01 01:00"),
        ("2023-04-02 00:00", "2023-04-02 00:00"),
        ("2023-04-03 00:00", "2023-04-02 00:00"),
    ]
    assert under_way(spark, *trips) == [(2023, 3, 5 * HOUR + 61 * 24 * HOUR + 1, 2), (2023, 4, HOUR, 1)]
    assert under_way(spark, *trips[4:]) == []
