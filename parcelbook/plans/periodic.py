"""Monthly runs over feeds that have since grown: each stores what it saw at its time.

All runs are computed in one pass (see ``operators.history``), so catching up on
years of them reads the feeds once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.functions import calendar as C
from parcelbook.operators import history as H
from parcelbook.operators import incremental as I
from parcelbook.operators import ledger as L
from parcelbook.plans.storage import checkpoint_root
from parcelbook.plans.warehouse import Warehouse
from parcelbook.schemas import MONEY_SQL

PAYMENTS = "payments"
PAID_RUNS = (I.CDM, "payments_offset")
PAYMENT_SCHEMA = (
    "run_at timestamp_ntz, courier_key string, settlement_year int, settlement_month int, "
    f"reward_due {MONEY_SQL}, paid_before {MONEY_SQL}, amount {MONEY_SQL}, run int"
)


def _stored_history(courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    checkpoint_root(courier_feed.sparkSession)
    return H.courier_month_history(courier_feed, delivery_feed).checkpoint(eager=True)


def settle_on_time(wh: Warehouse, courier_feed: DataFrame, delivery_feed: DataFrame) -> None:
    """Store the ledger of every month as its own settlement computed it. Each month
    is replaced as a whole, and cleared if its settlement saw no facts."""
    rows = H.settled_on_time(_stored_history(courier_feed, delivery_feed)).persist()
    newest = rows.agg(F.max(F.struct("settlement_year", "settlement_month"))).first()[0]
    wh.overwrite_months(rows, C.months_between(L.FIRST_MONTH, tuple(newest or L.FIRST_MONTH)))
    rows.unpersist()


def pay(wh: Warehouse, courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """Add the payments of every run that has not paid yet; returns all payments.

    Runs up to the saved one are left as they are. Those after it are written as
    whole partitions and the last is saved afterwards, so a run that stopped before
    that is written again and pays nothing twice."""
    arrived = courier_feed.select("fetched_at").union(delivery_feed.select("fetched_at"))
    last = arrived.agg(F.max(C.first_run(F.col("fetched_at")))).first()[0]
    paid = wh.cursor(PAID_RUNS)
    if last is not None and last > paid:
        rows = H.payments(_stored_history(courier_feed, delivery_feed), last)
        rows = rows.withColumn("run", C.first_run(F.col("run_at"))).where(F.col("run") > paid)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(wh.path(PAYMENTS))
        wh.save_cursors({PAID_RUNS: last})
    return wh.read(PAYMENTS, PAYMENT_SCHEMA).drop("run")
