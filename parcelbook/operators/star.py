"""The whole star schema over two feeds as one lazy plan (no writes).

Used by the read-only jobs; the writing jobs in ``plans`` apply the same
operators to batches after their cursors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from parcelbook.operators import dimensions as D
from parcelbook.operators import facts as X
from parcelbook.operators import staging as S
from parcelbook.operators.joins import DEFAULT_HOT_SHARE
from parcelbook.plans.storage import checkpoint_root


class StarSchema:
    """Staging, dimensions and facts derived from a courier and a delivery feed.

    With ``materialize`` the parsed staged deliveries, which feed the address
    dimension and the fact candidates alike, are checkpointed once into the
    session's checkpoint folder, so the feed is scanned, staged and parsed
    once; hot couriers and addresses are then found on that slice and
    joined through a bounded broadcast. Without it the plan stays lazy and
    adaptive execution handles skewed joins."""

    def __init__(
        self,
        courier_feed: DataFrame,
        delivery_feed: DataFrame,
        hot_share: float | None = None,
        materialize: bool = False,
    ):
        self.courier_feed = courier_feed
        self.delivery_feed = delivery_feed
        self.materialize = materialize
        self.hot_share = hot_share if hot_share is not None or not materialize else DEFAULT_HOT_SHARE

    @cached_property
    def staged_couriers(self) -> DataFrame:
        return S.stage_couriers(self.courier_feed)

    @cached_property
    def staged_deliveries(self) -> DataFrame:
        return S.stage_deliveries(self.delivery_feed)

    @cached_property
    def parsed(self) -> DataFrame:
        parsed = S.parse_deliveries(self.staged_deliveries)
        if self.materialize:
            checkpoint_root(parsed.sparkSession)
            parsed = parsed.checkpoint(eager=True)
        return parsed

    @cached_property
    def couriers(self) -> DataFrame:
        return D.dim_couriers(self.staged_couriers)

    @cached_property
    def addresses(self) -> DataFrame:
        return D.dim_addresses(self.parsed)

    @cached_property
    def orders(self) -> DataFrame:
        return D.dim_orders(self.parsed)

    @cached_property
    def deliveries(self) -> DataFrame:
        return D.dim_deliveries(self.parsed)

    @cached_property
    def resolved(self) -> DataFrame:
        cands = X.candidates(self.parsed, keep=["fetched_at", "order_id"])
        if self.materialize:  # each lookup reads its input twice, for hot keys and for the others
            cands = cands.checkpoint(eager=True)
        return X.resolve(cands, self.couriers, self.addresses, self.hot_share)

    @cached_property
    def facts(self) -> DataFrame:
        return X.to_facts(self.resolved)

    @cached_property
    def facts_with_arrival(self) -> DataFrame:
        """Facts with the landing time of their staged delivery row."""
        return X.to_facts(self.resolved, keep=["fetched_at"])

    @cached_property
    def held(self) -> DataFrame:
        return X.to_held(self.resolved)
