"""Settlement calendar: months are calendar months of the order time.

Month filters are written as timestamp ranges so they reach the Parquet
scan as pushed filters (``year(ts) = y`` would not be pushed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month is settled on the 10th of the following month at 02:30.
SETTLEMENT_DAY = 10
SETTLEMENT_TIME = dt.time(2, 30)


def month_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def next_month(year: int, month: int) -> tuple[int, int]:
    return (year + 1, 1) if month == 12 else (year, month + 1)


def months_between(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Every month from ``first`` to ``last``, inclusive."""
    months = []
    while first <= last:
        months.append(first)
        first = next_month(*first)
    return months


def month_range(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """[first instant of the month, first instant of the next month)."""
    return month_start(year, month), month_start(*next_month(year, month))


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; a Python datetime literal would carry the
    session zone and could move an order between months."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def in_month(ts: Column, year: int, month: int) -> Column:
    lo, hi = month_range(year, month)
    return (ts >= ts_literal(lo)) & (ts < ts_literal(hi))


def settlement_year(ts: Column) -> Column:
    return F.year(ts).cast("int")


def settlement_month(ts: Column) -> Column:
    return F.month(ts).cast("int")


def settlement_time(ts: Column) -> Column:
    """02:30 on the 10th of the month after the month of ts."""
    first = F.trunc(ts.cast("date"), "month")
    settle_day = F.date_add(F.add_months(first, 1), SETTLEMENT_DAY - 1)
    return F.make_timestamp_ntz(
        F.year(settle_day), F.month(settle_day), F.dayofmonth(settle_day),
        F.lit(SETTLEMENT_TIME.hour), F.lit(SETTLEMENT_TIME.minute), F.lit(0),
    )


def month_number(ts: Column) -> Column:
    """Months counted through all years, so that neighbouring months differ by one."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def first_run(arrived: Column) -> Column:
    """Number of the month whose settlement is the first to start at or after ``arrived``."""
    since = dt.timedelta(days=SETTLEMENT_DAY - 1, hours=SETTLEMENT_TIME.hour, minutes=SETTLEMENT_TIME.minute)
    return month_number(arrived - F.lit(since + dt.timedelta(microseconds=1)))


def run_time(number: Column) -> Column:
    """When the month with this number is settled."""
    return settlement_time(F.make_timestamp_ntz(F.floor(number / 12), number % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if end is earlier).

    Computed from the fields of ``end - start``, which for zone-less
    timestamps is plain wall-clock arithmetic. (``timestamp_diff`` applies
    the session time zone, so a difference spanning a daylight-saving change
    would be off by an hour.)"""
    iv = end - start
    seconds = (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv) * 3600
        + F.extract(F.lit("MINUTE"), iv) * 60
        + F.extract(F.lit("SECOND"), iv)
    )
    return (seconds * 1_000_000).cast("bigint")
