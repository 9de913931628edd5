"""Rating-tiered courier payout.

The payout for a courier-month is the larger of a share of the month's
order value and a minimum amount times the number of orders. The tier is
chosen by the unrounded mean rating, compared exactly as
``rate_sum >= lower_bound * orders_count`` so no rounded mean ever decides
a tier.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelbook.functions.money import dec


@dataclass(frozen=True)
class Tier:
    lower_bound: Decimal  # lowest mean rating of the tier (inclusive)
    share: Decimal  # share of the month's order value
    minimum: Decimal  # minimum per order


# The default tariff: mean rating below 4 -> 5% / 100 per order;
# 4 to below 4.5 -> 7% / 150; 4.5 to below 4.9 -> 8% / 175; 4.9 and up -> 10% / 200.
DEFAULT_TARIFF: tuple[Tier, ...] = (
    Tier(Decimal("0"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    Tier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)

# Company's processing fee on order value, and the share of tips the
# courier keeps after the payment fee.
PROCESSING_FEE_SHARE = Decimal("0.25")
TIPS_KEPT_SHARE = Decimal("0.95")


def _reaches(rate_sum: Column, count: Column, bound: Decimal) -> Column:
    # Precisions stay well under 38 so the comparison widens both sides
    # without dropping the bound's fraction.
    return rate_sum.cast("decimal(20,0)") >= dec(bound) * count.cast("decimal(20,0)")


def tier_number(rate_sum: Column, count: Column, tariff=DEFAULT_TARIFF) -> Column:
    """1-based tier index chosen by the exact mean rating rate_sum / count."""
    expr = F.lit(1)
    for i, tier in enumerate(tariff[1:], start=2):
        expr = F.when(_reaches(rate_sum, count, tier.lower_bound), F.lit(i)).otherwise(expr)
    return expr


def _pick(tier: Column, tariff, attr: str) -> Column:
    expr = dec(getattr(tariff[0], attr))
    for i, t in enumerate(tariff[1:], start=2):
        expr = F.when(tier == i, dec(getattr(t, attr))).otherwise(expr)
    return expr


def tier_share(tier: Column, tariff=DEFAULT_TARIFF) -> Column:
    return _pick(tier, tariff, "share")


def tier_minimum(tier: Column, tariff=DEFAULT_TARIFF) -> Column:
    return _pick(tier, tariff, "minimum")


def payout(tier: Column, total: Column, count: Column, tariff=DEFAULT_TARIFF) -> Column:
    """Unrounded payout: greatest(share * total, minimum * count)."""
    by_share = tier_share(tier, tariff) * total
    by_minimum = tier_minimum(tier, tariff) * count.cast("decimal(20,0)")
    return F.greatest(by_share, by_minimum)


def on_minimum(tier: Column, total: Column, count: Column, tariff=DEFAULT_TARIFF) -> Column:
    """True when the per-order minimum is at least the share of value."""
    return tier_minimum(tier, tariff) * count.cast("decimal(20,0)") >= tier_share(tier, tariff) * total


def processing_fee(total: Column) -> Column:
    return total * dec(PROCESSING_FEE_SHARE)


def reward(payout_value: Column, tips: Column) -> Column:
    """Unrounded reward: payout plus the kept share of tips."""
    return payout_value + tips * dec(TIPS_KEPT_SHARE)
