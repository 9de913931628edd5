"""Time arithmetic on zone-less timestamps is the same in every session zone."""

import datetime as dt

from pyspark.sql import functions as F

from parcelbook.functions import calendar as C


def test_differences_ignore_daylight_saving(spark):
    # 02:30 on 2024-03-10 does not exist in New York; the value has no zone.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 4, 12, 11, 1, 44, 502880))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    want = int(((dt.datetime(2024, 4, 12, 11, 1, 44, 502880) - dt.datetime(2024, 3, 10, 2, 30))
                / dt.timedelta(microseconds=1)))
    for zone in ("UTC", "America/New_York", "Europe/Moscow"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = df.select(
            C.micros_between(F.col("s"), F.col("e")).alias("m"),
            C.micros_between(F.col("e"), F.col("s")).alias("back"),
            C.settlement_time(F.col("s")).alias("settle"),
        ).first()
        assert row.m == want and row.back == -want
        assert row.settle == dt.datetime(2024, 4, 10, 2, 30)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
