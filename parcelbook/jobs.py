"""Named jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds
``courier_feed.parquet``, ``delivery_feed.parquet``, ``settled_ledger.parquet``
and ``cursor_log.parquet``. Reports read the feeds and write no table, but may
checkpoint the parsed deliveries when called. Jobs that maintain warehouse
tables write under a fresh folder inside the session's checkpoint directory
and return the tables read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.functions import calendar as C
from parcelbook.functions import json_fields as J
from parcelbook.operators import dimensions as D
from parcelbook.operators import facts as X
from parcelbook.operators import incremental as I
from parcelbook.operators import ledger as L
from parcelbook.operators import quality as Q
from parcelbook.operators import reports as R
from parcelbook.operators import staging as S
from parcelbook.operators import working_time as WT
from parcelbook.operators.star import StarSchema
from parcelbook.plans import periodic as PR
from parcelbook.plans.storage import fresh_folder
from parcelbook.plans.warehouse import Warehouse
from parcelbook.schemas import MONEY_SQL
from parcelbook.sources import feeds
from parcelbook.streaming import feeds as SF


FEEDS = {"couriers": feeds.COURIER_FEED, "deliveries": feeds.DELIVERY_FEED}


def star(spark: SparkSession, tables_dir: str) -> StarSchema:
    """The star schema over the landed feeds, parsed once per job."""
    return StarSchema(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir), materialize=True)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse in a fresh folder under the session's checkpoint folder."""
    return Warehouse(spark, fresh_folder(spark, label))


def _staged(spark: SparkSession, tables_dir: str, *which: str) -> Warehouse:
    """A warehouse with the named feeds staged; rows that cannot be staged are in quarantine tables."""
    wh = _warehouse(spark, "staged")
    for name in which:
        wh.stage_feed(feeds.read_table(spark, tables_dir, FEEDS[name]), name)
    return wh


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One dimension table, built from its feed; the staged rows it rejects are in a table of their own."""
    wh = _staged(spark, tables_dir, "couriers" if name == "couriers" else "deliveries")
    wh.star_schema_load(facts=False, dimensions=(name,))
    return wh.read(name)


def _loaded_star(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A warehouse with both feeds staged and the star schema loaded."""
    wh = _staged(spark, tables_dir, "couriers", "deliveries")
    wh.star_schema_load()
    return wh


# -- staging ---------------------------------------------------------------

def stage_courier_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table of couriers: one row per courier key, first arrival wins; payload kept as landed."""
    return _staged(spark, tables_dir, "couriers").staged("couriers")


def stage_delivery_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table of deliveries: one row per order, first delivery wins; payload kept as landed."""
    return _staged(spark, tables_dir, "deliveries").staged("deliveries")


def parse_delivery_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged delivery with its fields typed; a field failing its type is null."""
    return star(spark, tables_dir).parsed.select(*S.PARSED_COLUMNS)


# -- dimensions ------------------------------------------------------------

def dim_couriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier dimension: staging id, source courier id and the first name sent."""
    return _dimension(spark, tables_dir, "couriers")


def dim_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address dimension: each exact address text with the staging id of its first sighting."""
    return _dimension(spark, tables_dir, "addresses")


def dim_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dimension: order key, order time and exact order value of valid staged rows."""
    return _dimension(spark, tables_dir, "orders")


def dim_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery dimension: one row per delivery id (lowest staging id), with time, rating and tip."""
    return _dimension(spark, tables_dir, "deliveries")


# -- facts -----------------------------------------------------------------

def fct_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, partitioned by order month: deliveries whose order, courier and
    address all resolve. The others are held in a table of their own."""
    return _loaded_star(spark, tables_dir).facts()


def missing_dimension_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery-dimension row: nodata = 1 when its order, courier or address is missing."""
    return X.missing_dimension_flag(star(spark, tables_dir).resolved)


def resolve_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged delivery with the ids of the delivery, order, courier and address it names."""
    s = star(spark, tables_dir)
    return X.resolve_fact_keys(s.parsed, s.deliveries, s.couriers, s.addresses)


def backlog_drain(spark: SparkSession, tables_dir: str, batch_size: int = 1000) -> DataFrame:
    """Stage both feeds, load the dimensions, then load facts in bounded
    batches that are held whole when any delivery lacks a dimension; returns
    the fact table."""
    wh = _warehouse(spark, "drain")
    wh.staging_run(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    wh.star_schema_load(facts=False)
    wh.drain_facts(batch_size)
    return wh.facts()


def late_dimension_gate(spark: SparkSession, tables_dir: str, batch_size: int = 1000) -> DataFrame:
    """The rows that block the first held batch of the bounded-batch fact loader, and what each lacks."""
    return X.to_held(X.bounded_drain(star(spark, tables_dir).resolved, batch_size).held)


def month_filter(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Facts ordered in one month (default: the month of the newest order)."""
    facts = star(spark, tables_dir).facts
    if year is None or month is None:
        return L.in_latest_month(facts)
    return L.month_filter(facts, year, month)


def delivery_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivery the feed sent: the month in which it is paid, or where it stopped."""
    s = star(spark, tables_dir)
    return R.delivery_trace(s.delivery_feed, s.parsed, s.resolved)


def fact_with_courier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact with its courier's name."""
    s = star(spark, tables_dir)
    return L.fact_with_courier(s.facts, s.couriers)


# -- ledger ----------------------------------------------------------------

def courier_ledger(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Settle one month (default: the month of the newest order) into the ledger table; returns its rows."""
    wh = _loaded_star(spark, tables_dir)
    settled = wh.newest_month() if year is None or month is None else (year, month)
    months = [settled] if settled else []
    wh.settle_months(months)
    return wh.ledger_months(months)


def ledger_backfill(spark: SparkSession, tables_dir: str, first=L.FIRST_MONTH, last=None) -> DataFrame:
    """Settle every month from October 2022 (or ``first``) to ``last`` (default: the month of
    the newest order) into the ledger table, in one aggregation; returns their rows."""
    wh = _loaded_star(spark, tables_dir)
    months = C.months_between(first, last or wh.newest_month() or first)
    wh.settle_months(months)
    return wh.ledger_months(months)


def courier_statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery beside its courier's payout of the month and the rule that gave it."""
    s = star(spark, tables_dir)
    facts = X.to_facts(s.resolved, keep=[F.col("order_id").alias("order_key"), "address"])
    return L.statement_lines(facts, s.couriers)


def payout_rule_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier and month: the payout, and what it would be if the minimum held for every single order."""
    return L.payout_rule_gap(star(spark, tables_dir).facts)


def hourly_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier and month: the reward per hour under way, counting overlapping orders once, and how many ran at once."""
    s = star(spark, tables_dir)
    return WT.hourly_earnings(s.facts, s.couriers)


def courier_month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier and order month: exact counts and sums the ledger is computed from."""
    stats = L.courier_month_stats(star(spark, tables_dir).facts)
    return stats.withColumns({c: F.col(c).cast(MONEY_SQL) for c in ("orders_total_sum", "courier_tips_sum")})


def delivery_month_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact beside its courier's figures for the same order month."""
    return L.delivery_month_window(star(spark, tables_dir).facts)

# -- incremental helpers ---------------------------------------------------

DEFAULT_SPLIT_TIME = dt.datetime(2024, 1, 1)


def cursor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every load: the latest save per layer and key."""
    return I.cursor_state(feeds.cursor_log(spark, tables_dir))


def incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery feed rows after the saved staging cursor."""
    cursor = I.position(feeds.cursor_log(spark, tables_dir), I.STG, I.DELIVERIES_OFFSET)
    return I.after_cursor(feeds.delivery_feed(spark, tables_dir), cursor)


def new_keys_only(spark: SparkSession, tables_dir: str, t: dt.datetime = DEFAULT_SPLIT_TIME) -> DataFrame:
    """Deliveries landed after ``t`` whose order key was not staged from the rows up to ``t``."""
    return I.batch_new_keys(feeds.delivery_feed(spark, tables_dir), t)


def surrogate_keys(spark: SparkSession, tables_dir: str, stored_max: int = 0) -> DataFrame:
    """New ids for address texts: unique, above ``stored_max``, rising with first sighting."""
    rows = star(spark, tables_dir).addresses.select("address", F.col("id").alias("first_seen"))
    return I.surrogate_keys(rows, "first_seen", stored_max).select("address", "first_seen", "id")


def bounded_batch(spark: SparkSession, tables_dir: str, cursor: int = 0, n: int = 1000) -> DataFrame:
    """The ``n`` staged deliveries with the lowest ids above ``cursor``."""
    staged = S.stage_deliveries(feeds.delivery_feed(spark, tables_dir))
    return I.bounded_batch(staged.select("id", "object_key", "object_value"), cursor, n)


def load_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows read, rejected and inserted, and the cursor each rule would save."""
    return I.load_statistics(feeds.courier_feed(spark, tables_dir), "_id", "couriers").unionByName(
        I.load_statistics(feeds.delivery_feed(spark, tables_dir), "order_id", "deliveries")
    )


# -- audits ----------------------------------------------------------------

def validate_delivery_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery payloads failing the schema, each with all of its faults, kept in a table."""
    faults = Q.validate_delivery_payloads(feeds.delivery_feed(spark, tables_dir))
    return _warehouse(spark, "audit").record(faults, "faulty_deliveries")


def validate_courier_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier payloads failing the schema, each with its faults, kept in a table."""
    faults = Q.validate_courier_payloads(feeds.courier_feed(spark, tables_dir))
    return _warehouse(spark, "audit").record(faults, "faulty_couriers")


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings table: stored ledger rows whose courier id is no courier-dimension id."""
    wh = _staged(spark, tables_dir, "couriers")
    wh.star_schema_load(facts=False, dimensions=("couriers",))
    return wh.record(Q.foreign_key_check(feeds.settled_ledger(spark, tables_dir), wh.read("couriers")), "foreign_key_findings")


def key_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings table: broken unique keys and not-null rules of the stored ledger."""
    findings = Q.key_constraint_check(feeds.settled_ledger(spark, tables_dir))
    return _warehouse(spark, "audit").record(findings, "key_findings")


def ledger_arithmetic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows whose fee, payout or reward do not follow from their own figures."""
    return Q.ledger_arithmetic_check(feeds.settled_ledger(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and top-level field: rows carrying it, rows where it is null, known or not."""
    return Q.payload_schema_drift(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))


def feed_duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed positions landed more than once, and whether the copies are identical."""
    return Q.feed_duplicate_pages(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))


def canonical_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier payloads as canonical JSON text (sorted keys, no spaces)."""
    rows = S.classify(feeds.courier_feed(spark, tables_dir), "_id").where(
        F.col("reason").isNull() | (F.col("reason") == S.MISSING_KEY)
    )
    return rows.select("seq", J.canonical(F.col("payload")).alias("canonical")).dropDuplicates(["seq"])


# -- reports ---------------------------------------------------------------

def courier_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later courier payloads whose name differs from the first one (ignored by staging)."""
    return R.courier_renames(feeds.courier_feed(spark, tables_dir))


def repeated_order_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries dropped at staging because their order arrived earlier."""
    return R.repeated_order_deliveries(feeds.delivery_feed(spark, tables_dir))


def shared_delivery_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery ids carried by several staged orders, and the order that gets the fact."""
    return R.shared_delivery_ids(star(spark, tables_dir).parsed)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders landed after their order month was settled (02:30 on the 10th of the next month)."""
    return R.late_arrivals(star(spark, tables_dir).parsed)


def orphan_courier_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier ids named by deliveries that no courier row carries."""
    s = star(spark, tables_dir)
    return R.orphan_courier_deliveries(s.parsed, s.couriers)


def courier_late_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Couriers whose own record landed after some of their deliveries."""
    s = star(spark, tables_dir)
    return R.courier_late_arrival(s.parsed, s.couriers, s.staged_couriers)


def new_addresses_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses counted under the order month of their first staged row."""
    return R.new_addresses_by_month(star(spark, tables_dir).parsed)


def address_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that differ only in spacing or Unicode form."""
    return R.address_variants(star(spark, tables_dir).addresses)


def late_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month: facts, facts landed after settlement, and their share."""
    return R.late_share_by_month(star(spark, tables_dir).facts_with_arrival)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per order month and rating."""
    return R.rating_histogram(star(spark, tables_dir).facts)


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per order month (HyperLogLog++, about 1% error)."""
    return R.approx_distinct_addresses(star(spark, tables_dir).facts)


def delivery_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery minutes per order month."""
    return R.delivery_time_quantiles(star(spark, tables_dir).facts)


def approx_hot_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses holding an outsized share of all facts, with their counts."""
    s = star(spark, tables_dir)
    return R.hot_addresses(s.facts, s.addresses)


def address_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: facts, distinct couriers, first and last order time."""
    s = star(spark, tables_dir)
    return R.address_delivery_counts(s.facts, s.addresses)


def _full_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger for every month with facts."""
    s = star(spark, tables_dir)
    return L.all_months(s.facts, s.couriers)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and tier: settled couriers, how many got the per-order minimum, payout total."""
    s = star(spark, tables_dir)
    return R.tier_distribution(L.courier_month_stats(s.facts), L.all_months(s.facts, s.couriers))


def top_couriers_by_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-paid couriers of every month."""
    return R.top_couriers_by_reward(_full_ledger(spark, tables_dir))


def courier_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each courier's monthly ledger rows summed per year."""
    return R.courier_year_summary(_full_ledger(spark, tables_dir))


def reward_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row beside the courier's previous settled month and the change in reward."""
    return R.reward_month_change(_full_ledger(spark, tables_dir))


def ledger_restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courier-months added, removed or changed between the stored ledger and a fresh settlement."""
    return R.restatement_diff(feeds.settled_ledger(spark, tables_dir), _full_ledger(spark, tables_dir))


def _restated_months(ledger: DataFrame, schema: StarSchema) -> list[tuple[int, int]]:
    """Stored months with a fact landed after the month's latest settlement."""
    month = ["settlement_year", "settlement_month"]
    settled = ledger.groupBy(*month).agg(F.max("settled_at").alias("last_settled"))
    landed = L.with_period(schema.facts_with_arrival).groupBy(*month).agg(F.max("fetched_at").alias("last_landed"))
    late = landed.join(settled, month).where(F.col("last_landed") > F.col("last_settled"))
    return [(r[0], r[1]) for r in late.select(*month).collect()]


# -- jobs that write -------------------------------------------------------

def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole warehouse from both feeds; return the ledger table."""
    wh = _warehouse(spark, "warehouse")
    wh.run(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    return wh.ledger()


def staging_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both feeds after their cursors into a fresh warehouse; returns both staging tables."""
    wh = _warehouse(spark, "staging")
    wh.staging_run(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    return wh.staged_tables()


def star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both feeds, then load the four dimensions and the facts; returns the fact table."""
    return _loaded_star(spark, tables_dir).facts()


def continue_warehouse(spark: SparkSession, tables_dir: str, name: str, since: dt.datetime = DEFAULT_SPLIT_TIME) -> DataFrame:
    """Open the warehouse stored under ``name``, load the rows landed after ``since``, and
    return the ledger of the months that got new facts."""
    wh = Warehouse.named(spark, name)
    couriers = I.split_at(feeds.courier_feed(spark, tables_dir), since)[1]
    deliveries = I.split_at(feeds.delivery_feed(spark, tables_dir), since)[1]
    return wh.ledger_months(wh.load_arrivals(couriers, deliveries).touched_months)


def replay_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, snapshot every table, run again over the same feeds, and report
    rows added and removed per table (all zero when the rerun is a no-op)."""
    wh = _warehouse(spark, "replay")
    cf, dfeed = feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir)
    wh.run(cf, dfeed)
    return wh.replay_changes(cf, dfeed)


def month_overwrite(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Load the stored ledger, replace one month with a fresh settlement
    (default: the latest stored month), return the table afterwards."""
    stored = feeds.settled_ledger(spark, tables_dir)
    if year is None or month is None:
        row = stored.agg(F.max(F.struct("settlement_year", "settlement_month")).alias("m")).first()["m"]
        year, month = row[0], row[1]
    wh = _warehouse(spark, "ledger")
    wh.load_ledger(stored)
    s = star(spark, tables_dir)
    wh.overwrite_months(L.courier_ledger(s.facts, s.couriers, year, month), [(year, month)])
    return wh.ledger()


def scheduled_settlement(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Every month as it was settled at its time, from what had arrived by then, in the ledger
    stored under ``name`` (a new one if none is given)."""
    name = name or f"settled-{uuid.uuid4().hex[:12]}"
    PR.settle_on_time(Warehouse.named(spark, name), feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    return Warehouse.named(spark, name).ledger()


def payment_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each monthly run pays: the new month, and what earlier months owe or were overpaid."""
    return PR.pay(_warehouse(spark, "payments"), feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))


def month_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-settle the stored months that received deliveries after they were
    settled; write them over the stored ledger and return their rows."""
    stored = feeds.settled_ledger(spark, tables_dir)
    s = star(spark, tables_dir)
    months = _restated_months(stored, s)
    wh = _warehouse(spark, "restatement")
    wh.load_ledger(stored)
    due = F.lit(False)
    for year, month in months:
        due = due | C.in_month(F.col("order_ts"), year, month)
    wh.overwrite_months(L.all_months(s.facts.where(due), s.couriers), months)
    return wh.ledger_months(months)


def insert_if_absent(spark: SparkSession, tables_dir: str, t: dt.datetime = DEFAULT_SPLIT_TIME) -> DataFrame:
    """Stage the rows landed up to t, append the later rows twice; the second
    append adds nothing. Returns the staging table."""
    before, after = I.split_at(feeds.delivery_feed(spark, tables_dir), t)
    wh = _warehouse(spark, "append")
    wh.stage_batch(before, "deliveries")
    wh.stage_batch(after, "deliveries")
    wh.stage_batch(after, "deliveries")
    return wh.staged("deliveries")


def resume_from_saved_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage deliveries up to the saved staging cursor, adopt that cursor,
    then continue from it; returns the rows the continuing run added."""
    delivery = feeds.delivery_feed(spark, tables_dir)
    wh = _warehouse(spark, "resume")
    cursor = wh.import_cursor(feeds.cursor_log(spark, tables_dir), (I.STG, I.DELIVERIES_OFFSET))
    wh.stage_batch(delivery.where(F.col("seq") <= cursor), "deliveries")
    wh.save_cursors({(I.STG, I.DELIVERIES_OFFSET): cursor})
    wh.stage_feed(delivery, "deliveries")
    return wh.staged("deliveries").where(F.col("id") > cursor)


def stream_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both feeds into staging; returns the staged deliveries."""
    wh = _warehouse(spark, "stream-staging")
    for which, name in (("couriers", feeds.COURIER_FEED), ("deliveries", feeds.DELIVERY_FEED)):
        q = SF.stage_stream(wh, SF.feed_stream(spark, feeds.table_path(tables_dir, name)), which, wh.path("_streams"))
        q.awaitTermination()
    return wh.staged("deliveries")


def _star_stream(spark: SparkSession, tables_dir: str, settle: bool) -> Warehouse:
    """Run the one-query stream over both feeds until the available files are consumed."""
    wh = _warehouse(spark, "stream-ledger" if settle else "stream-star")
    q = SF.star_stream(
        wh,
        SF.feed_stream(spark, feeds.table_path(tables_dir, feeds.COURIER_FEED)),
        SF.feed_stream(spark, feeds.table_path(tables_dir, feeds.DELIVERY_FEED)),
        wh.path("_streams"),
        settle=settle,
    )
    q.awaitTermination()
    return wh


def stream_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep dimensions and facts current from both feeds as a stream; returns the fact table."""
    return _star_stream(spark, tables_dir, settle=False).facts()


def stream_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the ledger current from both feeds as a stream; returns the ledger table."""
    return _star_stream(spark, tables_dir, settle=True).ledger()


# -- load reports ----------------------------------------------------------

def held_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries waiting for their order, courier or address, with what each lacks."""
    return star(spark, tables_dir).held


def quarantined_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that cannot be staged: feed, seq, reason."""
    c = S.quarantine(feeds.courier_feed(spark, tables_dir), "_id").select(F.lit("couriers").alias("feed"), "seq", "reason")
    d = S.quarantine(feeds.delivery_feed(spark, tables_dir), "order_id").select(
        F.lit("deliveries").alias("feed"), "seq", "reason"
    )
    return c.unionByName(d)


def invalid_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows a dimension rejects: table_name, id, errors."""
    s = star(spark, tables_dir)
    parts = [
        ("couriers", D.invalid_couriers(s.staged_couriers)),
        ("orders", D.invalid_orders(s.parsed)),
        ("deliveries", D.invalid_deliveries(s.parsed)),
    ]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("table_name"), "id", "errors")
        out = df if out is None else out.unionByName(df)
    return out


def fact_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse from both feeds, then audit the stored facts for
    order, courier or address ids without a dimension row (empty when the
    keys hold)."""
    wh = _warehouse(spark, "audit")
    wh.run(feeds.courier_feed(spark, tables_dir), feeds.delivery_feed(spark, tables_dir))
    return wh.fact_key_audit()


def payout_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier and month: the ledger row with the tier, its share and
    minimum, and whether the share or the per-order minimum paid."""
    s = star(spark, tables_dir)
    return L.payout_statement(L.courier_month_stats(s.facts), s.couriers)

