"""The warehouse as Parquet tables under one root, loaded incrementally.

Layers and tables:
  stg:  stg_couriers, stg_deliveries (id, object_key, object_value,
        fetched_at) and their quarantines
  dds:  couriers, addresses, orders, deliveries, fct_deliveries
        (partitioned by order month), held (deliveries waiting for a
        dimension, one folder per fact run), invalid rows per dimension
  cdm:  courier_ledger, partitioned by settlement month
  cursors: append-only history of saved positions

Every step reads past its cursor, writes data first and saves its cursor
last. Staging and dimension tables lie in buckets by their key, facts in
months. Appends are anti-joined against the stored keys, so a step that
stopped after writing data and before saving its cursor can simply run
again: it adds nothing twice and then moves the cursor. A run that finds
nothing new writes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.errors import AnalysisException

from parcelbook import schemas as SC
from parcelbook.functions import calendar as C
from parcelbook.operators import dimensions as D
from parcelbook.operators import facts as X
from parcelbook.operators import incremental as I
from parcelbook.operators import ledger as L
from parcelbook.operators import staging as S
from parcelbook.operators.joins import DEFAULT_HOT_SHARE
from parcelbook.plans.keyed_table import COMPRESSION, KeyedTable
from parcelbook.plans.storage import folder_exists, named_folder, stored

STAGED_STORED = StructType(SC.STAGED.fields + [SC.FEED["fetched_at"]])

FACT_PARTITIONS = ["order_year", "order_month"]
LEDGER_PARTITIONS = ["settlement_year", "settlement_month"]

# Cursor keys of each step.
COURIERS_STG = (I.STG, "couriers_offset")
DELIVERIES_STG = (I.STG, "deliveries_offset")
ADDRESSES_DDS = (I.DDS, "addresses_offset")
COURIERS_DDS = (I.DDS, "couriers_offset")
ORDERS_DDS = (I.DDS, "orders_offset")
DELIVERIES_DDS = (I.DDS, "deliveries_offset")
FACTS_DDS = (I.DDS, "fct_deliveries_offset")

# Dimensions built from staged deliveries: cursor, business key, rows, rejected rows.
DELIVERY_DIMENSIONS = {
    "addresses": (ADDRESSES_DDS, "address", D.dim_addresses, D.skipped_addresses),
    "orders": (ORDERS_DDS, "id", D.dim_orders, D.invalid_orders),
    "deliveries": (DELIVERIES_DDS, "delivery_id", D.dim_deliveries, D.invalid_deliveries),
}
DIMENSIONS = ("couriers", *DELIVERY_DIMENSIONS)

# Tables that take each key once, and lie in buckets by it.
KEYED = {
    "stg_couriers": ("object_key", STAGED_STORED),
    "stg_deliveries": ("object_key", STAGED_STORED),
    "couriers": ("courier_id", SC.COURIERS),
    "addresses": ("address", SC.ADDRESSES),
    "orders": ("id", SC.ORDERS),
    "deliveries": ("delivery_id", SC.DELIVERIES),
}

HELD_SCHEMA = StructType(
    [
        SC.FACTS["id"],
        SC.DELIVERIES["delivery_id"],
        SC.DELIVERIES["delivery_ts"],
        SC.DELIVERIES["rate"],
        SC.DELIVERIES["tip_sum"],
        SC.FACTS["order_ts"],
        SC.FACTS["sum"],
        SC.COURIERS["courier_id"],
        SC.ADDRESSES["address"],
        StructField("order_ok", BooleanType()),
    ]
)


# What Spark says of a table whose folder holds no finished file.
NOT_WRITTEN = "UNABLE_TO_INFER_SCHEMA"

UNSETTLED = "order_year int, order_month int, noted_at bigint, settled boolean"


class StopBeforeCursor(Exception):
    """Raised by a step told to stop after its data and before its cursor."""


class FeedError(RuntimeError):
    """Raised after a staging run in which a feed failed; the other feed is loaded."""


@dataclass
class RunReport:
    """What one run did: rows appended per table and the cursors saved."""

    appended: dict = field(default_factory=dict)
    cursors: dict = field(default_factory=dict)
    touched_months: list = field(default_factory=list)
    errors: dict = field(default_factory=dict)


class Warehouse:
    """A warehouse rooted at ``root`` (a folder the cluster can share)."""

    TABLES = [
        "stg_couriers",
        "stg_deliveries",
        "addresses",
        "couriers",
        "orders",
        "deliveries",
        "fct_deliveries",
        "courier_ledger",
    ]

    def __init__(
        self, spark: SparkSession, root: str, hot_share: float | None = DEFAULT_HOT_SHARE, key_buckets: int | None = None
    ):
        """``key_buckets`` is for a new warehouse: how many buckets its keyed tables get
        (default: the session's number of shuffle partitions). A stored one keeps its number."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.hot_share = hot_share
        self._new_buckets = key_buckets

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Warehouse:
        """The warehouse stored under ``name`` in the session's shared folder, also by an earlier session."""
        return cls(spark, named_folder(spark, name))

    # -- storage -----------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _stored(self, table: str) -> DataFrame | None:
        """A stored table; None before its first write. An unreadable table is an error."""
        if not folder_exists(self.spark, self.path(table)):
            return None
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as exc:
            if exc.getCondition() != NOT_WRITTEN:
                raise
            return None

    def _exists(self, table: str) -> bool:
        return self._stored(table) is not None

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """A stored table, or an empty frame of ``schema`` before its first write."""
        if schema is None and table in KEYED:
            schema = KEYED[table][1]
        stored = self._stored(table)
        if stored is None:
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        return stored

    def _append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append").option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table))

    def _written(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
        """Append and return the number of rows written (observed during the
        write itself, so the anti join is not evaluated twice)."""
        obs = Observation(f"rows_{table}")
        rows = F.count(F.lit(1)).alias("n")
        if table in KEYED:
            keyed = self._keyed(table)
            keyed.append(keyed.dealt(df).observe(obs, rows))
        else:
            self._append(df.observe(obs, rows), table, partition_by)
        return int(obs.get.get("n", 0))

    @cached_property
    def key_buckets(self) -> int:
        """The number of buckets of every keyed table, stored before the first of them is written."""
        stored = self._stored("layout")
        if stored is not None:
            return stored.first()[0]
        buckets = self._new_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._append(self.spark.createDataFrame([(buckets,)], "key_buckets int").coalesce(1), "layout")
        return buckets

    def _keyed(self, table: str) -> KeyedTable:
        key, schema = KEYED[table]
        return KeyedTable(self.spark, self.path(table), schema, key, self.key_buckets)

    def _unstored(self, rows: DataFrame, table: str, key: str, bound: int | None = None) -> DataFrame:
        """Rows whose key the table does not hold yet; ``bound`` is the most rows there can be."""
        stored = self._stored(table)
        if stored is None:
            return rows
        return I.absent_keys(rows, self._keyed(table).read() if table in KEYED else stored, key, bound)

    def _unstored_facts(self, facts: DataFrame, months: list[tuple[int, int]], bound: int | None = None) -> DataFrame:
        """Facts not stored yet, with their partition columns. A fact never changes its
        month, so only the stored facts of the given months are read."""
        facts = self._by_month(facts)
        stored = self._stored("fct_deliveries")
        if stored is None:
            return facts
        return I.absent_keys(facts, stored.where(self._in_months(months, *FACT_PARTITIONS)), "id", bound)

    @staticmethod
    def _in_months(months: list[tuple[int, int]], year: str, month: str) -> F.Column:
        due = F.lit(False)
        for y, m in months:
            due = due | ((F.col(year) == y) & (F.col(month) == m))
        return due

    def record(self, findings: DataFrame, table: str) -> DataFrame:
        """Append audit findings or rejected rows to a table of their own; returns the table."""
        self._append(findings, table)
        return self.read(table)

    # -- cursors -----------------------------------------------------------

    def cursors(self) -> DataFrame:
        return I.cursor_state(self.read("cursors", SC.CURSOR))

    def cursor(self, key: tuple[str, str]) -> int:
        return self.positions().get(key, 0)

    def positions(self) -> dict[tuple[str, str], int]:
        """Current position of every load (one small read of the history)."""
        rows = self.cursors().select("layer", "workflow_key", "position").collect()
        return {(r[0], r[1]): int(r[2] or 0) for r in rows}

    def save_cursors(self, values: dict[tuple[str, str], int], extra: dict | None = None) -> None:
        """Append one cursor row per load: data first, cursor last."""
        if not values:
            return
        log = self.read("cursors", SC.CURSOR)
        last = log.agg(F.max("id")).first()[0] or 0
        now = dt.datetime.now().replace(microsecond=0)
        rows = []
        for i, ((layer, key), pos) in enumerate(sorted(values.items()), start=1):
            settings = {key: str(int(pos))}
            settings.update((extra or {}).get((layer, key), {}))
            rows.append((last + i, layer, key, json.dumps(settings), now))
        self._append(self.spark.createDataFrame(rows, SC.CURSOR), "cursors")

    def _cursor_settings(self, key: tuple[str, str]) -> dict:
        log = self.read("cursors", SC.CURSOR).where(
            (F.col("layer") == key[0]) & (F.col("workflow_key") == key[1])
        )
        row = log.orderBy(F.col("id").desc()).limit(1).select("workflow_settings").first()
        return json.loads(row[0]) if row else {}

    # -- staging -----------------------------------------------------------

    def stage_feed(self, feed: DataFrame, which: str, stop_before_cursor: bool = False) -> RunReport:
        """Land rows of one feed after its cursor; which = 'couriers' or 'deliveries'."""
        key_field, cursor_key, table = {
            "couriers": (SC.COURIER_KEY, COURIERS_STG, "stg_couriers"),
            "deliveries": (SC.DELIVERY_KEY, DELIVERIES_STG, "stg_deliveries"),
        }[which]
        report = RunReport()
        cur = self.cursor(cursor_key)
        batch = I.after_cursor(feed, cur)
        read_to, rows = batch.agg(F.max("seq"), F.count(F.lit(1))).first()
        if read_to is None:
            return report
        new_rows = self._unstored(S.stage(batch, key_field), table, "object_key", rows)
        report.appended[table] = self._written(new_rows.select(*STAGED_STORED.fieldNames()), table)
        q_table = f"quarantine_{which}"
        bad = self._unstored(S.quarantine(batch, key_field), q_table, "seq", rows)
        report.appended[q_table] = self._written(bad.select(*SC.QUARANTINE.fieldNames()), q_table)
        if stop_before_cursor:
            raise StopBeforeCursor(table)
        self.save_cursors({cursor_key: read_to})
        report.cursors[cursor_key] = read_to
        return report

    def stage_batch(self, batch: DataFrame, which: str) -> int:
        """Land one micro-batch of a feed (no cursor filter: the stream's
        checkpoint tracks what was read). Saves the feed cursor after the data."""
        key_field, cursor_key, table = {
            "couriers": (SC.COURIER_KEY, COURIERS_STG, "stg_couriers"),
            "deliveries": (SC.DELIVERY_KEY, DELIVERIES_STG, "stg_deliveries"),
        }[which]
        read_from, read_to, rows = batch.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
        if read_to is None:
            return 0
        fresh = self._unstored(S.stage(batch, key_field), table, "object_key", rows)
        self._reopen(fresh, which, read_from)
        n = self._written(fresh.select(*STAGED_STORED.fieldNames()), table)
        q_table = f"quarantine_{which}"
        bad = self._unstored(S.quarantine(batch, key_field), q_table, "seq", rows)
        self._written(bad.select(*SC.QUARANTINE.fieldNames()), q_table)
        self.save_cursors({cursor_key: max(read_to, self.cursor(cursor_key))})
        return n

    def _reopen(self, fresh: DataFrame, which: str, read_from: int) -> None:
        """Move star-schema cursors back if new rows stand at positions they have passed.

        Files of a stream may arrive out of order. The cursors move before the rows
        are stored, so that a stop in between loses nothing; loading a position
        again adds nothing twice."""
        keys = [COURIERS_DDS] if which == "couriers" else [ADDRESSES_DDS, ORDERS_DDS, DELIVERIES_DDS, FACTS_DDS]
        positions = self.positions()
        if all(positions.get(k, 0) < read_from for k in keys):
            return
        least = fresh.agg(F.min("id")).first()[0]
        back = {k: least - 1 for k in keys if least is not None and positions.get(k, 0) >= least}
        held = self._cursor_settings(FACTS_DDS).get("held") if FACTS_DDS in back else None
        self.save_cursors(back, {FACTS_DDS: {"held": held}} if held else None)

    def import_cursor(self, log: DataFrame, key: tuple[str, str]) -> int:
        """Adopt the current position of one load from another cursor history."""
        pos = I.position(log, *key)
        self.save_cursors({key: pos})
        return pos

    def staging_run(self, courier_feed: DataFrame, delivery_feed: DataFrame, stop_before_cursor: bool = False) -> RunReport:
        """Stage couriers, then deliveries. A fault in one feed does not stop the
        other, and is raised once both were tried."""
        report = RunReport()
        for which, feed in (("couriers", courier_feed), ("deliveries", delivery_feed)):
            try:
                r = self.stage_feed(feed, which, stop_before_cursor)
            except StopBeforeCursor:
                raise
            except Exception as exc:
                report.errors[which] = exc
                continue
            report.appended.update(r.appended)
            report.cursors.update(r.cursors)
        if report.errors:
            raise FeedError(f"feeds not loaded: {', '.join(report.errors)}") from next(iter(report.errors.values()))
        return report

    def land(self, source: DataFrameReader, which: str) -> DataFrame:
        """Read one feed from a paged source, from the saved cursor to its end, into
        staging; returns the staged rows this added. Every page is requested once:
        the objects are written down before staging reads them."""
        cursor = self.cursor(COURIERS_STG if which == "couriers" else DELIVERIES_STG)
        self.stage_feed(source.option("start_offset", cursor).load().checkpoint(eager=True), which)
        return self.staged(which).where(F.col("id") > cursor)

    # -- star schema -------------------------------------------------------

    def _held(self) -> DataFrame:
        folder = self._cursor_settings(FACTS_DDS).get("held")
        if folder is None:
            return self.spark.createDataFrame([], HELD_SCHEMA)
        return self.read(folder, HELD_SCHEMA)

    def held_report(self) -> DataFrame:
        """Deliveries waiting for a dimension, with what each lacked when facts were last loaded."""
        folder = self._cursor_settings(FACTS_DDS).get("held")
        rows = self.spark.createDataFrame([], SC.HELD) if folder is None else self.read(folder).withColumnRenamed("courier_id", "courier_key")
        return rows.select(*SC.HELD.fieldNames())

    def star_schema_load(
        self, stop_before_cursor: bool = False, facts: bool = True, dimensions: tuple[str, ...] = DIMENSIONS
    ) -> RunReport:
        """Load the four dimensions, then the facts, from one fixed snapshot
        of staging; save the five cursors after their data. With
        ``facts=False`` only the named dimensions are loaded (see ``drain_facts``)."""
        report = RunReport()
        stg_c = self.read("stg_couriers", STAGED_STORED)
        stg_d = self.read("stg_deliveries", STAGED_STORED)
        hi_c = stg_c.agg(F.max("id")).first()[0] or 0
        hi_d = stg_d.agg(F.max("id")).first()[0] or 0
        pos = self.positions()
        saves: dict = {}

        cur_c = pos.get(COURIERS_DDS, 0)
        if "couriers" in dimensions and hi_c > cur_c:
            batch = stg_c.where((F.col("id") > cur_c) & (F.col("id") <= hi_c))
            self._load_dimension(report, "couriers", "courier_id", D.dim_couriers(batch), D.invalid_couriers(batch), hi_c - cur_c)
            saves[COURIERS_DDS] = hi_c

        loads = {name: DELIVERY_DIMENSIONS[name] for name in dimensions if name in DELIVERY_DIMENSIONS}
        fact_cursor = pos.get(FACTS_DDS, 0)
        lo = min([pos.get(load[0], 0) for load in loads.values()] + ([fact_cursor] if facts else []), default=hi_d)
        held = self._held()
        has_held = facts and held.limit(1).count() > 0
        if hi_d > lo or has_held:
            parsed = self._parsed_slice(stg_d, lo, hi_d)
            for name, (cursor_key, key, rows, rejected) in loads.items():
                cur = pos.get(cursor_key, 0)
                if hi_d > cur:
                    part = parsed.where(F.col("id") > cur)
                    self._load_dimension(report, name, key, rows(part), rejected(part), hi_d - cur)
                    saves[cursor_key] = hi_d
            extra = None
            fact_report, held_folder = (
                self._load_facts(parsed, fact_cursor, hi_d, held) if facts else (RunReport(), None)
            )
            report.appended.update(fact_report.appended)
            report.touched_months = fact_report.touched_months
            if held_folder is not None:
                saves[FACTS_DDS] = max(hi_d, fact_cursor)
                extra = {FACTS_DDS: {"held": held_folder}}
        else:
            extra = None
        if stop_before_cursor:
            raise StopBeforeCursor("dds")
        self.save_cursors(saves, extra)
        report.cursors.update(saves)
        return report

    def _parsed_slice(self, stg_d: DataFrame, lo: int, hi: int) -> DataFrame:
        """Parse staged deliveries in (lo, hi] once and keep the result for
        every dimension and the facts of this run (a written table, so the
        lineage is cut and a lost executor does not re-parse the slice)."""
        part = stg_d.where((F.col("id") > lo) & (F.col("id") <= hi))
        return self._kept(S.parse_deliveries(part), "parsed")

    @staticmethod
    def _kept(rows: DataFrame, label: str) -> DataFrame:
        """Rows that later steps of a run read several times."""
        return stored(rows, label, compression=COMPRESSION)

    def _candidates(self, parsed: DataFrame, after: int) -> DataFrame:
        """Parsed rows after a cursor that are in the delivery dimension.

        Few valid rows are not, as they repeat the delivery id of another. These are found
        by their ids alone, and left out where the wide rows are read, without a shuffle."""
        new = F.col("id") > after
        rows = parsed.where(new & F.col("delivery_ok"))
        loaded = self.read("deliveries", SC.DELIVERIES).where(new).select("id")
        repeated = self._kept(rows.select("id").join(loaded, "id", "left_anti"), "repeated")
        return rows.select(*HELD_SCHEMA.fieldNames()).join(repeated, "id", "left_anti")

    def _resolved(self, cands: DataFrame) -> DataFrame:
        """Candidates with the ids they resolve to. Their texts are kept where one is missing."""
        resolved = X.resolve(
            cands, self.read("couriers", SC.COURIERS), self.read("addresses", SC.ADDRESSES), self.hot_share
        )
        texts = {c: F.when(~X.is_resolved(), F.col(c)) for c in ("delivery_id", "courier_id", "address")}
        return self._kept(resolved.withColumns(texts), "resolved")

    def _load_dimension(
        self, report: RunReport, table: str, key: str, rows: DataFrame, rejected: DataFrame, bound: int
    ) -> None:
        """Append the rows with new keys, and report the staged rows that the dimension rejects.
        Staging ids are unique positions, so the width of their range bounds the rows."""
        fields = getattr(SC, table.upper()).fieldNames()
        report.appended[table] = self._written(self._unstored(rows, table, key, bound).select(*fields), table)
        invalid = f"invalid_{table}"
        self._written(self._unstored(rejected, invalid, "id", bound).select("id", "errors"), invalid)

    def _load_facts(self, parsed: DataFrame, fact_cursor: int, hi: int, held: DataFrame) -> tuple[RunReport, str | None]:
        """Resolve new delivery rows plus the held ones; append the facts,
        keep the rest held. Returns the report and the new held folder."""
        report = RunReport()
        fresh = self._candidates(parsed, fact_cursor)
        cands, waiting = fresh, held.count()
        if waiting:  # a held row is also fresh when its position is read again
            older = held.select(*HELD_SCHEMA.fieldNames()).join(fresh.select("id"), "id", "left_anti")
            cands = fresh.unionByName(older)
        bound = (hi - fact_cursor) + waiting  # ids in the range plus the held rows
        resolved = self._resolved(cands)
        facts = X.to_facts(resolved)
        facts = self._unstored_facts(facts, self._note_months(facts), bound)
        obs = Observation("facts")
        observed = facts.observe(
            obs, F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("order_year", "order_month")).alias("months")
        )
        self._append(observed, "fct_deliveries", FACT_PARTITIONS)
        result = obs.get
        report.appended["fct_deliveries"] = int(result.get("n", 0))
        report.touched_months = sorted((r[0], r[1]) for r in result.get("months") or [])
        if report.appended["fct_deliveries"] == 0 and fresh.isEmpty():
            return report, None  # nothing new resolved and nothing new held
        folder = f"held/{uuid.uuid4().hex[:12]}"
        missing = [F.col(f"{name}_ref").isNull().alias(f"{name}_missing") for name in ("order", "courier", "address")]
        resolved.where(~X.is_resolved()).select(*HELD_SCHEMA.fieldNames(), *missing).write.parquet(self.path(folder))
        return report, folder

    @staticmethod
    def _by_month(facts: DataFrame) -> DataFrame:
        """Facts with their partition columns."""
        ts = F.col("order_ts")
        return facts.withColumns({"order_year": C.settlement_year(ts), "order_month": C.settlement_month(ts)})

    def drain_facts(self, batch_size: int = 1000) -> RunReport:
        """Load facts in bounded batches after the fact cursor, holding the
        first batch in which any delivery lacks a dimension, together with
        every later one (the whole-batch rule; ``star_schema_load`` holds
        single rows instead). Facts are appended first, then a cursor for each
        loaded batch, the last of which names the table of the held batch. Use
        one of the two fact modes per warehouse."""
        report = RunReport()
        cursor = self.cursor(FACTS_DDS)
        staged = self.read("stg_deliveries", STAGED_STORED).where(F.col("id") > cursor)
        parsed = self._kept(S.parse_deliveries(staged), "parsed")
        resolved = X.resolve(
            self._candidates(parsed, cursor), self.read("couriers", SC.COURIERS), self.read("addresses", SC.ADDRESSES),
            self.hot_share,
        )
        drain = X.bounded_drain(resolved, batch_size)
        # a run that stopped before its cursor has stored some
        emitted = self._unstored_facts(drain.facts, self._note_months(drain.facts))
        obs = Observation("drained")
        observed = emitted.observe(
            obs, F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("order_year", "order_month")).alias("months")
        )
        self._append(observed, "fct_deliveries", FACT_PARTITIONS)
        report.appended["fct_deliveries"] = int(obs.get.get("n", 0))
        report.touched_months = sorted((r[0], r[1]) for r in obs.get.get("months") or [])
        folder = f"blocked/{uuid.uuid4().hex[:12]}"
        X.with_missing(drain.held).write.parquet(self.path(folder))
        last = self._save_batch_cursors(drain.ends)
        report.cursors[FACTS_DDS] = max(cursor, last)
        self.save_cursors({FACTS_DDS: report.cursors[FACTS_DDS]}, {FACTS_DDS: {"blocked": folder}})
        return report

    def _save_batch_cursors(self, ends: DataFrame) -> int:
        """Append the fact cursor after each batch but the last, whose id is returned.
        There may be many batches, so their rows are written where they are."""
        count, last = ends.agg(F.count("*"), F.max("id")).first()
        saved = self.read("cursors", SC.CURSOR).agg(F.max("id")).first()[0] or 0
        layer, key = FACTS_DDS
        settings = F.to_json(F.create_map(F.lit(key), F.col("id").cast("string")))
        now = F.lit(dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        rows = ends.where(F.col("batch") < count).select(F.col("batch") + saved, F.lit(layer), F.lit(key), settings, now)
        self._append(rows.toDF(*SC.CURSOR.fieldNames()), "cursors")
        return last or 0

    def fact_key_audit(self) -> DataFrame:
        """Stored facts whose order, courier or address id has no stored dimension row."""
        from parcelbook.operators.quality import fact_foreign_keys

        return fact_foreign_keys(
            self.facts(), self.read("orders", SC.ORDERS), self.read("couriers", SC.COURIERS),
            self.read("addresses", SC.ADDRESSES),
        )

    def held_batch(self) -> DataFrame:
        """All deliveries of the batch that the last ``drain_facts`` held, with what each lacks, if anything."""
        folder = self._cursor_settings(FACTS_DDS).get("blocked")
        return self.read(folder, SC.HELD) if folder else self.spark.createDataFrame([], SC.HELD)

    def blocked_report(self) -> DataFrame:
        """The deliveries that keep the held batch back."""
        return self.held_batch().where("order_missing OR courier_missing OR address_missing")

    # -- ledger ------------------------------------------------------------

    def facts(self) -> DataFrame:
        return self.read("fct_deliveries", SC.FACTS).select(*SC.FACT_COLUMNS)

    def ledger(self) -> DataFrame:
        schema = StructType(SC.LEDGER.fields)
        return self.read("courier_ledger", schema).select(*SC.LEDGER_COLUMNS)

    def _note_months(self, facts: DataFrame) -> list[tuple[int, int]]:
        """Record the order months of facts before they are stored, so that a
        stop at any later point still leaves their ledger months due; returns them."""
        periods = facts.select(C.settlement_year(F.col("order_ts")).alias("y"), C.settlement_month(F.col("order_ts")).alias("m"))
        months = [tuple(r) for r in periods.distinct().collect()]
        self._mark_months(months, settled=False)
        return months

    def _mark_months(self, months: list[tuple[int, int]], settled: bool) -> None:
        if months:
            rows = [(y, m, time.time_ns(), settled) for y, m in months]
            self._append(self.spark.createDataFrame(rows, UNSETTLED).coalesce(1), "unsettled_months")

    def unsettled_months(self) -> list[tuple[int, int]]:
        """Order months that received facts since their ledger month was last written."""
        notes = self.read("unsettled_months", StructType.fromDDL(UNSETTLED)).groupBy("order_year", "order_month")
        due = notes.agg(F.max_by("settled", "noted_at").alias("settled")).where("NOT settled")
        return sorted((r.order_year, r.order_month) for r in due.collect())

    def newest_month(self) -> tuple[int, int] | None:
        """The month of the newest fact, read from the partition columns alone."""
        stored = self._stored("fct_deliveries")
        newest = None if stored is None else stored.agg(F.max(F.struct(*FACT_PARTITIONS))).first()[0]
        return None if newest is None else (newest[0], newest[1])

    def ledger_months(self, months: list[tuple[int, int]]) -> DataFrame:
        """The stored ledger rows of the given months; only their partitions are read."""
        return self.ledger().where(self._in_months(months, *LEDGER_PARTITIONS))

    def settle_months(self, months: list[tuple[int, int]]) -> int:
        """Replace the given ledger months with fresh rows computed from the
        stored facts; other months stay as stored. A month with no facts is
        cleared. Facts are read only from the touched order-month partitions."""
        if not months:
            return 0
        if not self._exists("fct_deliveries"):
            fresh = self.spark.createDataFrame([], SC.LEDGER)
        else:
            facts = self.read("fct_deliveries").where(self._in_months(months, *FACT_PARTITIONS))
            fresh = L.settle(L.courier_month_stats(facts.select(*SC.FACT_COLUMNS)), self.read("couriers", SC.COURIERS))
        rows = self.overwrite_months(fresh, months)
        self._mark_months(sorted(set(months) & set(self.unsettled_months())), settled=True)
        return rows

    def overwrite_months(self, rows: DataFrame, months: list[tuple[int, int]], table: str = "courier_ledger") -> int:
        """Write ``rows`` as the whole content of ``months`` in ``table``.

        Months with rows are replaced by a dynamic partition overwrite (one
        job); months left without rows are cleared by writing an empty
        partition, since a dynamic overwrite leaves untouched partitions."""
        stamped = rows.select(*SC.LEDGER_COLUMNS).withColumn(
            "settled_at", F.lit(dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        ).persist()
        present = {(r[0], r[1]) for r in stamped.select(*LEDGER_PARTITIONS).distinct().collect()}
        # Rows of a month go together, so that it gets few files; adaptive
        # execution splits a month that is too large for one task.
        (
            stamped.hint("rebalance", *LEDGER_PARTITIONS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*LEDGER_PARTITIONS)
            .parquet(self.path(table))
        )
        empty = stamped.limit(0).drop(*LEDGER_PARTITIONS)
        for y, m in sorted(set(months) - present):
            empty.write.mode("overwrite").parquet(f"{self.path(table)}/settlement_year={y}/settlement_month={m}")
        n = stamped.count()
        stamped.unpersist()
        return n

    def load_ledger(self, stored: DataFrame) -> None:
        """Copy ledger rows written elsewhere (with their ``settled_at``) into
        this warehouse's ledger table, partitioned by settlement month."""
        rows = stored.select(*SC.LEDGER_COLUMNS, "settled_at")
        self._append(rows, "courier_ledger", LEDGER_PARTITIONS)

    def staged(self, which: str) -> DataFrame:
        """One staging table: id, object_key, object_value."""
        return self.read(f"stg_{which}", STAGED_STORED).select(*SC.STAGED.fieldNames())

    def staged_tables(self) -> DataFrame:
        """Both staging tables with a ``feed`` column."""
        parts = [self.staged(w).select(F.lit(w).alias("feed"), "*") for w in ("couriers", "deliveries")]
        return parts[0].unionByName(parts[1])

    # -- whole runs --------------------------------------------------------

    def run(self, courier_feed: DataFrame, delivery_feed: DataFrame) -> RunReport:
        """Staging, star schema, then every ledger month that is due, also from
        an earlier run that stopped before settling."""
        report = self.staging_run(courier_feed, delivery_feed)
        star = self.star_schema_load()
        report.appended.update(star.appended)
        report.cursors.update(star.cursors)
        report.touched_months = star.touched_months
        self.settle_months(self.unsettled_months())
        return report

    def load_arrivals(self, courier_rows: DataFrame, delivery_rows: DataFrame) -> RunReport:
        """Load newly arrived feed rows, whatever their positions, and settle the
        months they change."""
        self.stage_batch(courier_rows, "couriers")
        self.stage_batch(delivery_rows, "deliveries")
        report = self.star_schema_load()
        self.settle_months(self.unsettled_months())
        return report

    def replay_changes(self, courier_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
        """Run again over the given feeds and report, per table, the rows the
        run added and removed (compared as multisets of row hashes)."""
        before = {t: self._kept(self._row_hashes(t), "snapshot") for t in self.TABLES}
        cursors_before = self.positions()
        self.run(courier_feed, delivery_feed)
        rows = []
        for t in self.TABLES:
            both = self._row_hashes(t).withColumn("n", F.lit(1)).unionByName(before[t].withColumn("n", F.lit(-1)))
            change = both.groupBy("hash").agg(F.sum("n").alias("n"))
            added, removed = F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))
            rows.append((t, *[int(n or 0) for n in change.agg(added, removed).first()]))
        if self.positions() != cursors_before:
            rows.append(("cursors", 1, 1))
        return self.spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_removed bigint")

    def _row_hashes(self, table: str) -> DataFrame:
        """The hash of each row of a table. A null leaves a hash as it is, so nulls are flagged."""
        rows = self.ledger() if table == "courier_ledger" else self._plain(table)
        return rows.select(F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).alias("hash"))

    def _plain(self, table: str) -> DataFrame:
        schemas = {
            "stg_couriers": STAGED_STORED,
            "stg_deliveries": STAGED_STORED,
            "addresses": SC.ADDRESSES,
            "couriers": SC.COURIERS,
            "orders": SC.ORDERS,
            "deliveries": SC.DELIVERIES,
            "fct_deliveries": SC.FACTS,
        }
        schema = schemas[table]
        return self.read(table, schema).select(*schema.fieldNames())

