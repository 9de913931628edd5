"""What each monthly settlement could see, worked out for all of them in one pass.

A settlement sees the feed rows that had arrived when it started and takes them
for the whole feeds. A row that arrives later but stands earlier in its feed then
replaces the row that had won its key. So each staged row holds from one settlement
to another, and so does all that follows from it. Settlements are numbered by the
month they settle (``calendar.month_number``); ``seen_from`` is the first that sees a
row and ``seen_until`` the first that no longer does, null if all later ones do.

Rows are reduced per key and settlement before they meet, so a key never has more
rows than there are settlements, however often it was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelbook.functions import calendar as C
from parcelbook.functions import tariff as T
from parcelbook.functions.money import to_money
from parcelbook.operators import dimensions as D
from parcelbook.operators import ledger as L
from parcelbook.operators import staging as S
from parcelbook.schemas import COURIER_KEY, DELIVERY_KEY

SEEN = ["seen_from", "seen_until"]
SUMS = {"orders_count": "bigint", "orders_total_sum": "decimal(29,2)", "rate_sum": "bigint", "courier_tips_sum": "decimal(29,2)"}


def staged_versions(feed: DataFrame, key_field: str) -> DataFrame:
    """Staged rows as each settlement finds them: id, object_key, object_value, seen_from, seen_until."""
    rows = S.classify(feed, key_field).where(F.col("reason").isNull() & F.col("fetched_at").isNotNull())
    first = F.min(F.struct(F.col("seq").alias("id"), F.col("payload").alias("object_value"))).alias("row")
    rows = rows.groupBy("object_key", C.first_run(F.col("fetched_at")).alias("seen_from")).agg(first)
    order = Window.partitionBy("object_key").orderBy("seen_from")
    before = F.min("row.id").over(order.rowsBetween(Window.unboundedPreceding, -1))
    winners = rows.withColumn("before", before).where(F.col("before").isNull() | (F.col("row.id") < F.col("before")))
    return winners.select("row.id", "object_key", "row.object_value", "seen_from", F.lead("seen_from").over(order).alias("seen_until"))


def delivery_versions(parsed: DataFrame, newest: int) -> DataFrame:
    """The delivery dimension as each settlement finds it, with all parsed columns.

    ``parsed`` are parsed staged versions; of several with one delivery id that a
    settlement sees, the one with the lowest id counts. ``newest`` is the last
    settlement that sees anything new."""
    others = [c for c in parsed.columns if c not in ("id", "delivery_id", *SEEN)]
    first = lambda *cols: F.min(F.struct("id", *(F.col(c) for c in others), *cols)).alias("row")
    rows = parsed.where("delivery_ok").groupBy("delivery_id", *SEEN).agg(first())
    alone = Window.partitionBy("delivery_id")
    rows = rows.select("delivery_id", "row.*", *SEEN, F.count("*").over(alone).alias("rivals"))
    runs = F.explode(F.sequence("seen_from", F.coalesce(F.col("seen_until") - 1, F.lit(newest)))).alias("run")
    shared = rows.where("rivals > 1").select("delivery_id", "id", *others, runs).groupBy("delivery_id", "run").agg(first())
    until = F.when(F.col("run") < newest, F.col("run") + 1).alias("seen_until")
    shared = shared.select("delivery_id", "row.*", F.col("run").alias("seen_from"), until)
    return rows.where("rivals = 1").drop("rivals").unionByName(shared)


def courier_month_history(courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """Counts and sums of facts that appear and disappear together.

    Columns: courier_key, courier_id, courier_name, settlement_year,
    settlement_month, the sums a settlement needs, seen_from and seen_until. What a
    settlement sees of a courier and month is the total of the rows that hold for it."""
    arrived = [f.agg(F.max(C.first_run(F.col("fetched_at")))).first()[0] for f in (courier_feed, delivery_feed)]
    parsed = S.parse_deliveries(staged_versions(delivery_feed, DELIVERY_KEY))
    # the order and the address of a delivery come from the same staged row
    facts = delivery_versions(parsed, max((a for a in arrived if a is not None), default=0)).where("order_ok AND address IS NOT NULL")
    month = ["settlement_year", "settlement_month"]
    sums = L.with_period(facts).groupBy("courier_id", *month, *SEEN).agg(
        F.count("*").alias("orders_count"), F.sum("sum").alias("orders_total_sum"), F.sum("rate").cast("bigint").alias("rate_sum"), F.sum("tip_sum").alias("courier_tips_sum")
    )
    couriers = D.courier_rows(staged_versions(courier_feed, COURIER_KEY)).where(F.col("name").isNotNull()).select(
        F.col("id").alias("courier_ref"), F.col("courier_id").alias("courier_key"), F.col("name").alias("courier_name"), *(F.col(c).alias(f"courier_{c}") for c in SEEN)
    )
    both = sums.join(couriers, F.col("courier_id") == F.col("courier_key"))
    both = both.withColumns({"seen_from": F.greatest("seen_from", "courier_seen_from"), "seen_until": F.least("seen_until", "courier_seen_until")})
    both = both.where("seen_until IS NULL OR seen_from < seen_until")
    return both.select("courier_key", F.col("courier_ref").alias("courier_id"), "courier_name", *month, *SUMS, *SEEN)


def _totals(window: Window | None = None) -> list[F.Column]:
    """The sums added up again, with their types."""
    return [(F.sum(c) if window is None else F.sum(c).over(window)).cast(kind).alias(c) for c, kind in SUMS.items()]


def _settled_months(history: DataFrame) -> DataFrame:
    year, month = L.FIRST_MONTH
    number = (F.col("settlement_year") * 12 + F.col("settlement_month") - 1).cast("int")
    return history.withColumn("month", number).where(F.col("month") >= year * 12 + month - 1)


def settled_on_time(history: DataFrame) -> DataFrame:
    """Ledger rows of every month as its own settlement computed them."""
    seen = _settled_months(history).where("seen_from <= month AND (seen_until IS NULL OR seen_until > month)")
    stats = seen.groupBy("courier_id", "settlement_year", "settlement_month").agg(*_totals())
    names = seen.groupBy(F.col("courier_id").alias("id")).agg(F.first("courier_name").alias("name"))
    return L.settle(stats, names)


def payments(history: DataFrame, last_run: int, tariff=T.DEFAULT_TARIFF) -> DataFrame:
    """What each settlement pays if it pays all months anew, less what was paid before.

    run_at, courier_key, settlement_year, settlement_month, reward_due, paid_before
    and amount, a row where the amount is not 0. ``last_run`` numbers the last settlement."""
    rows = _settled_months(history).withColumn("seen_from", F.greatest("seen_from", "month"))
    rows = rows.where("seen_until IS NULL OR seen_from < seen_until")
    taken = rows.where("seen_until IS NOT NULL").withColumns({c: -F.col(c) for c in SUMS}).withColumn("seen_from", F.col("seen_until"))
    key = ["courier_key", "settlement_year", "settlement_month"]
    changes = rows.unionByName(taken).where(F.col("seen_from") <= last_run).groupBy(*key, "seen_from").agg(*_totals())
    order = Window.partitionBy(*key).orderBy("seen_from")
    totals = changes.select(*key, "seen_from", *_totals(order))
    count, total, tips = (F.col(c) for c in ("orders_count", "orders_total_sum", "courier_tips_sum"))
    pay = T.payout(T.tier_number(F.col("rate_sum"), count, tariff), total, count, tariff)
    due = totals.withColumn("reward_due", F.when(count > 0, to_money(T.reward(pay, tips))).otherwise(to_money(F.lit(0))))
    paid = due.withColumn("paid_before", F.coalesce(F.lag("reward_due").over(order), to_money(F.lit(0))))
    amount = to_money(F.col("reward_due") - F.col("paid_before")).alias("amount")
    return paid.select(C.run_time(F.col("seen_from")).alias("run_at"), *key, "reward_due", "paid_before", amount).where("amount <> 0")
