"""Exact money arithmetic.

Money is DECIMAL(19,2). Intermediate values stay unrounded decimals and are
rounded once, last, half away from zero (Spark's `round` on decimals).
Constants are Python `Decimal`s so no double ever enters the arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelbook.schemas import MONEY_SQL


def dec(value: str | int | Decimal) -> Column:
    """A decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def to_money(c: Column) -> Column:
    """Round half away from zero to 2 places and store as DECIMAL(19,2)."""
    return F.round(c, 2).cast(MONEY_SQL)


def mean_rounded(total: Column, count: Column) -> Column:
    """total / count rounded to 2 places, half away from zero, computed in
    integers so no intermediate division is truncated.

    round(100 * s / n) = sign(s) * floor((200 * |s| + n) / (2 * n)) for n > 0.

    Both operands are DECIMAL(19,0), so Spark keeps 19 fractional digits in
    the quotient; a non-integer quotient a / b is at least 1 / b away from
    an integer and b < 10^19, so the floor is exact for any 64-bit input.
    """
    s = total.cast("bigint")
    n = count.cast("bigint")
    num = (F.abs(s) * 200 + n).cast("decimal(19,0)")
    den = (n * 2).cast("decimal(19,0)")
    hundredths = F.floor(num / den).cast("decimal(19,0)")
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return (signed / dec(100)).cast(MONEY_SQL)
