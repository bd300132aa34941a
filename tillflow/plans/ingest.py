"""Ingest landed stream captures into the raw log, entity tables and change log.

The store is a folder of per-batch changes layered over a stored snapshot
(the base tables).  Batch ``N`` writes each change table to its own
``<table>/batch_id=N`` folder in overwrite mode, then writes its metrics row
to ``commits/batch_id=N`` last.  Readers see only batches with a commit row,
so a batch is all or nothing, and a retried batch replaces its own partial
output instead of adding to it.

Orders are stored as immutable inserts plus money writes; the orders table is
the inserts joined to the latest money write per order (last wins), which is
how an overwrite is expressed without UPDATE on Parquet.

Write rules, applied to the events of a batch in arrival order
(capture file, then line number):

* an event is rejected whole, with every reason that applies, when its
  envelope or payload breaks a rule, its event id was seen under another
  offset, or the order it names is unknown (see :func:`validate_events`);
* the raw log gains each accepted event whose offset is new (first arrival);
* an order, line, payment or feedback row is inserted by the first accepted
  event with a new key;
* each accepted payment event for an order present at that point overwrites
  the order's money, a missing field writing NULL;
* the change log gains an INSERT per new order, an UPDATE per applied payment
  event and an INSERT per new payment, numbered above every stored id.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.images import ORDER_IMAGE_FIELDS, PAYMENT_IMAGE_FIELDS, row_image
from tillflow.functions.time import utc_date
from tillflow.functions.values import is_uuid
from tillflow.operators.events import KNOWN_TYPES, payload_reasons, with_typed_payload
from tillflow.operators.indexing import with_sequence
from tillflow.operators.joins import left_join_keyed
from tillflow.schemas import (
    AUDIT_LOG, EVENTS_RAW, FEEDBACK, ORDER_ITEMS, ORDERS, ORDERS_TABLE, PAYMENTS, PAYMENTS_TABLE,
)
from tillflow.session import remove_work_dir
from tillflow.sources.sse import capture_violations, decode_capture
from tillflow.sources.tables import read_table

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
BATCH_SIZE = 50
# Change tables of one batch are written by this many concurrent Spark jobs.
WRITE_THREADS = 6
MONEY = ["subtotal", "tax", "tip", "total"]

# Handler for a custom event type: events of that type in, named tables out.
Handler = Callable[[DataFrame], dict[str, DataFrame]]


class IngestRejected(RuntimeError):
    """Raised in ``fail`` mode when a batch holds a rejected event; nothing is written."""


def _with_batch(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(extra) + [T.StructField("batch_id", T.LongType())])


_ARR = [T.StructField("_file", T.StringType()), T.StructField("_line", T.LongType())]

# Change tables of the store.  Each is partitioned by batch_id.
CHANGE_SCHEMAS = {
    "raw": _with_batch(EVENTS_RAW),
    "order_inserts": _with_batch(T.StructType([f for f in ORDERS.fields if f.name not in MONEY]),
                                 *_ARR),
    "order_money": _with_batch(T.StructType([
        T.StructField("order_id", T.StringType()),
        *[T.StructField(m, T.DecimalType(10, 2)) for m in MONEY],
        T.StructField("updated_at", T.TimestampType())]), *_ARR),
    "order_items": _with_batch(ORDER_ITEMS),
    "payments": _with_batch(PAYMENTS),
    "feedback": _with_batch(FEEDBACK),
    "audit": _with_batch(AUDIT_LOG, _ARR[0]),
    "quarantine": _with_batch(T.StructType([
        T.StructField("capture_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType()))])),
    "violations": _with_batch(T.StructType([
        T.StructField("capture_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("data", T.StringType()), T.StructField("reason", T.StringType())])),
    "seen_ids": _with_batch(T.StructType([
        T.StructField("eid", T.StringType()), T.StructField("off", T.LongType()),
        T.StructField("first_batch", T.LongType()), T.StructField("_file", T.StringType()),
        T.StructField("_line", T.LongType())])),
    "order_index": _with_batch(T.StructType([T.StructField("order_id", T.StringType())])),
    "commits": _with_batch(T.StructType([
        T.StructField("events_processed", T.LongType()),
        T.StructField("events_rejected", T.LongType()),
        T.StructField("raw_rows_added", T.LongType()),
        T.StructField("execution_time_seconds", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("audit_max_id", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("unknown_type_events", T.LongType()),
        T.StructField("last_file", T.StringType()),
        T.StructField("last_line_no", T.LongType()),
        T.StructField("committed_at", T.TimestampType())])),
}


@dataclasses.dataclass
class BatchResult:
    """Counts of one applied batch, or of the batches of one run, and the place of its last event.

    ``events_processed`` also counts the reported non-object data lines, ``events`` does not.
    """
    batch_id: int
    events_processed: int
    events_rejected: int
    raw_rows_added: int
    execution_time_seconds: float
    events: int = 0
    unknown_type_events: int = 0
    last_file: str | None = None
    last_line_no: int | None = None


class IngestStore:
    """Per-batch change tables below ``root`` layered over the base tables at ``base_root``.

    One store belongs to one stream checkpoint: batch ids restart with a new
    checkpoint, so a new checkpoint needs a new store folder.
    """

    def __init__(self, spark: SparkSession, base_root: str, root: str):
        self.spark = spark
        self.base_root = base_root
        self.root = root.rstrip("/")
        self._initialised = False

    # -- layout -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def initialise(self) -> None:
        """Write the base order index once; change tables appear with the first batch."""
        if self._initialised:
            return
        if not self._exists_marker("base_order_index"):
            self._base_order_index().write.mode("overwrite").parquet(self.path("base_order_index"))
        self._initialised = True

    def has_commits(self) -> bool:
        """True once any batch has committed (checked on disk until it is)."""
        if not getattr(self, "_committed", False):
            self._committed = self._exists_marker("commits") or self._exists_marker("merged")
        return self._committed

    def _exists_marker(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def _base_order_index(self) -> DataFrame:
        """Order ids known before any batch: ``stored`` orders, and those of raw order_created events with their last ``logged_at``."""
        never = F.lit(None).cast("timestamp")
        orders = self.base("dining_orders").select(F.lower("order_id").alias("order_id"), F.lit(True).alias("stored"),
                                                   never.alias("logged_at"))
        raw_created = (self.base("events_raw").where(F.col("event_type") == "order_created")
                       .select(F.lower(F.get_json_object("payload", "$.order_id")).alias("order_id"), F.lit(False).alias("stored"),
                               F.coalesce("ingested_at", F.lit(_NO_EXPIRY)).alias("logged_at"))
                       .where(F.col("order_id").isNotNull()))
        return (orders.unionByName(raw_created).groupBy("order_id")
                .agg(F.max("stored").alias("stored"), F.max("logged_at").alias("logged_at")))

    # -- reads ------------------------------------------------------------
    def base(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_root, name)

    def changes(self, name: str, before: int | None = None, of: Column | None = None) -> DataFrame:
        """Committed rows of change table ``name``: of batches below ``before`` and whose commit row fits ``of``."""
        if not self.has_commits():
            return self.spark.createDataFrame([], CHANGE_SCHEMAS[name])
        df, commits = self._written(name), self._written("commits")
        if before is not None:
            df = df.where(F.col("batch_id") < before)
            commits = commits.where(F.col("batch_id") < before)
        if of is not None:
            commits = commits.where(of)
        if name == "commits":
            return df
        return df.join(commits.select("batch_id").distinct(), "batch_id", "left_semi")

    def merged_path(self, first: int, last: int) -> str:
        """Where the change tables of the batches ``first`` to ``last`` lie once they are merged."""
        return f"{self.path('merged')}/{first}-{last}"

    def merged_ranges(self) -> list[tuple[int, int]]:
        """First and last batch of the merged ranges that readers use, latest first; they adjoin and start at batch 0."""
        done = [tuple(map(int, name.split("-"))) for name in _subfolders(self.spark, self.path("merged"))
                if table_exists(self.spark, f"{self.path('merged')}/{name}/commits")]
        ranges, last = [], max((b for _, b in done), default=-1)
        while last >= 0:
            ranges.append(min(r for r in done if r[1] == last))
            last = ranges[-1][0] - 1
        return ranges

    def _written(self, name: str) -> DataFrame:
        """All rows of a change table: of merged batches from their merged files, of later ones from a folder each."""
        read = self.spark.read.schema(CHANGE_SCHEMAS[name])
        ranges = self.merged_ranges()
        if not ranges:
            return read.parquet(self.path(name))
        rows = read.parquet(*(f"{self.merged_path(*r)}/{name}" for r in ranges))
        later = [f"{self.path(name)}/{folder}" for folder in _subfolders(self.spark, self.path(name))
                 if int(folder.removeprefix("batch_id=")) > ranges[0][1]]
        if not later:
            return rows
        return rows.unionByName(self.spark.read.schema(CHANGE_SCHEMAS[name]).option("basePath", self.path(name)).parquet(*later))

    def custom_table(self, name: str) -> DataFrame:
        """Rows that custom handlers gave for table ``name``, of committed batches only."""
        rows = self.spark.read.parquet(f"{self.path('custom')}/{name}")
        return rows.join(self.changes("commits").select("batch_id"), "batch_id", "left_semi").drop("batch_id")

    # The raw log is the base table as delivered, or after the first retention that deletes
    # something a list of live partitions, one per ingestion day; and the live batches.  All
    # rows of a batch were ingested at once, so a batch expires whole and is never rewritten.
    def raw_log(self, before: int | None = None) -> DataFrame:
        """The raw event log as it stands: what retention and resets have left, and the rows of later batches."""
        version = self._raw_version()
        added = self.changes("raw", before, _live(version)).drop("batch_id")
        return self._stored_raw(version).unionByName(added)

    def _stored_raw(self, version: Row | None) -> DataFrame:
        if version is None or version["partitions"] is None:
            return self.base("events_raw")
        if not version["partitions"]:
            return self.spark.createDataFrame([], EVENTS_RAW)
        return self.spark.read.schema(EVENTS_RAW).parquet(*(p["path"] for p in version["partitions"]))

    def _raw_version(self) -> Row | None:
        if not table_exists(self.spark, self.path("raw_versions")):
            return None
        versions = self.spark.read.schema(_RAW_VERSION).parquet(self.path("raw_versions"))
        return versions.orderBy(F.col("version").desc()).first()

    def _switch(self, last: Row | None, **changed) -> None:
        """Write the next version row of the raw log.  Earlier partitions stay, so queries reading them finish."""
        row = last.asDict() if last else {"version": -1, "through_batch": -1, "run": 0, "run_start": 0}
        row |= changed | {"version": row["version"] + 1}
        self.spark.createDataFrame([tuple(row.get(f) for f in _RAW_VERSION.names)], _RAW_VERSION) \
            .write.mode("overwrite").parquet(f"{self.path('raw_versions')}/switch={row['version']}")

    def run(self) -> tuple[int, int]:
        """Number of the current run, and its first batch id; a reset of the raw log starts a new run."""
        version = self._raw_version()
        return (0, 0) if version is None else (version["run"], version["run_start"])

    def reset_raw_log(self) -> None:
        """Empty the raw log and start a new run; batches that commit from now on belong to it."""
        last, through = self._raw_version(), self.last_committed_batch()
        self._switch(last, partitions=[], through_batch=through, deleted_before=None,
                     run=(last["run"] if last else 0) + 1, run_start=through + 1)

    def expire_raw_log(self, bound: dt.datetime) -> tuple[int, int]:
        """Delete the raw rows ingested before ``bound``; returns how many went and how many are left.

        Days and batches that lie wholly before the bound leave the list of live ones, and only the
        day that the bound cuts is written anew.  When nothing is old enough, nothing is written.
        A batch that commits meanwhile stays: only batches up to the last one committed at the
        start are judged.
        """
        last, through = self._raw_version(), self.last_committed_batch()
        old = F.col("started_at") < F.lit(bound)
        batches = self.changes("commits", through + 1).where(F.lit(True) if last is None else _live(last)).agg(
            F.coalesce(F.sum(F.when(old, F.col("raw_rows_added"))), F.lit(0)).alias("gone"),
            F.coalesce(F.sum("raw_rows_added"), F.lit(0)).alias("all")).first()
        parts, gone, kept = self._expired_days(last, bound)
        gone, kept = gone + batches["gone"], kept + batches["all"] - batches["gone"]
        if gone:
            before = last["deleted_before"] if last else None
            self._switch(last, partitions=parts, through_batch=through, deleted_before=max(bound, _utc(before)) if before else bound)
        return int(gone), int(kept)

    def _expired_days(self, last: Row | None, bound: dt.datetime) -> tuple[list | None, int, int]:
        """The live partitions after ``bound``, and the rows that went and stayed."""
        stays = ~F.coalesce(F.col("ingested_at") < F.lit(bound), F.lit(False))
        version = last["version"] + 1 if last else 0
        if last is None or last["partitions"] is None:
            raw = self.base("events_raw")
            row = raw.agg(F.count_if(~stays).alias("gone"), F.count_if(stays).alias("kept")).first()
            return (self._write_days(raw.where(stays), version) if row["gone"] else None), row["gone"], row["kept"]
        days, cut = [], []
        for day in last["partitions"]:
            if day["last"] is None or _utc(day["first"]) >= bound:
                days.append(tuple(day))
            elif _utc(day["last"]) >= bound:
                cut.append(day["path"])
        if cut:
            days += self._write_days(self.spark.read.schema(EVENTS_RAW).parquet(*cut).where(stays), version)
        kept = sum(day[3] for day in days)
        return days, sum(day["rows"] for day in last["partitions"]) - kept, kept

    def _write_days(self, rows: DataFrame, version: int) -> list[tuple]:
        """Write raw rows by ingestion day; (path, first and last time, rows) of each day."""
        path = f"{self.path('raw_log')}/version={version}"
        (rows.withColumn("day", F.coalesce(utc_date("ingested_at").cast("string"), F.lit("none")))
         .repartitionByRange("ingested_at", "event_offset").sortWithinPartitions("day", "ingested_at", "event_offset")
         .write.mode("overwrite").partitionBy("day").parquet(path))
        schema = T.StructType([*EVENTS_RAW.fields, T.StructField("day", T.StringType())])
        days = (self.spark.read.schema(schema).parquet(path).groupBy("day")
                .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count("*").alias("rows")).collect())
        return [(f"{path}/day={d['day']}", d["first"], d["last"], d["rows"]) for d in days]

    def known_orders(self, before: int) -> DataFrame:
        """Ids of the orders that an event of batch ``before`` may name: in the orders table, or created in the raw log."""
        version = self._raw_version()
        index = self.spark.read.parquet(self.path("base_order_index"))
        if version is not None:
            logged = F.lit(not version["run"])
            if version["deleted_before"]:
                logged = logged & (F.col("logged_at") >= F.lit(_utc(version["deleted_before"])))
            index = index.where(F.col("stored") | logged)
        return (index.select("order_id").unionByName(self.changes("order_inserts", before).select("order_id"))
                .unionByName(self.changes("order_index", before, _live(version)).select("order_id")))

    def order_attributes(self, before: int | None = None) -> DataFrame:
        """Orders present in the table (money as stored in the base snapshot)."""
        base = self.base("dining_orders")
        inserted = self.changes("order_inserts", before).select(
            *[c for c in ORDERS.names if c not in MONEY],
            *[F.lit(None).cast("decimal(10,2)").alias(m) for m in MONEY])
        return base.unionByName(inserted.select(*ORDERS.names))

    def orders(self, before: int | None = None) -> DataFrame:
        """The orders table: present orders with the latest money write applied."""
        money = self.changes("order_money", before)
        row = F.struct(*[F.col(m) for m in MONEY], F.col("updated_at"))
        latest = (money.groupBy("order_id")
                  .agg(F.max_by(row, F.struct("batch_id", "_file", "_line")).alias("_m")))
        joined = self.order_attributes(before).join(latest, "order_id", "left")
        has = F.col("_m").isNotNull()
        return joined.select(
            *[F.col(c) for c in ("order_id", "visit_id", "service_type", "order_ts",
                                 "location_code")],
            *[F.when(has, F.col(f"_m.{m}")).otherwise(F.col(m)).alias(m) for m in MONEY],
            "created_at",
            F.when(has, F.col("_m.updated_at")).otherwise(F.col("updated_at")).alias("updated_at"))

    def table(self, name: str, before: int | None = None) -> DataFrame:
        """Base rows plus committed inserts of order_items, payments or feedback."""
        base_name = {"order_items": "order_items", "payments": "payments", "feedback": "feedback"}[name]
        return self.base(base_name).unionByName(self.changes(name, before).drop("batch_id"))

    def audit_added(self) -> DataFrame:
        return self.changes("audit").drop("batch_id", "_file")

    def quarantine(self) -> DataFrame:
        return self.changes("quarantine").drop("batch_id")

    def metrics(self, batch_size: int = BATCH_SIZE) -> DataFrame:
        """One row summing the committed batches of the run."""
        c = self.changes("commits")
        ev = F.coalesce(F.sum("events_processed"), F.lit(0)).cast("bigint")
        secs = F.coalesce(F.sum("execution_time_seconds"), F.lit(0.0))
        return c.agg(ev.alias("events_processed"),
                     F.coalesce(F.sum("events_rejected"), F.lit(0)).cast("bigint").alias("events_rejected"),
                     F.coalesce(F.sum("raw_rows_added"), F.lit(0)).cast("bigint").alias("raw_rows_added"),
                     secs.alias("execution_time_seconds")).select(
            "events_processed",
            F.ceil(F.col("events_processed") / F.lit(batch_size)).cast("bigint").alias("batches_processed"),
            "events_rejected", "raw_rows_added", "execution_time_seconds",
            F.when(F.col("execution_time_seconds") > 0,
                   F.col("events_processed") / F.col("execution_time_seconds"))
            .otherwise(F.lit(0.0)).alias("events_per_second"))

    def audit_max_id(self, before: int | None = None) -> int:
        """Highest change-log id so far: from the commit rows, else the stored log."""
        if self.has_commits():
            row = self.changes("commits", before).agg(F.max("audit_max_id").alias("m")).first()
            if row["m"] is not None:
                return int(row["m"])
        row = self.base("audit_log").agg(F.max("id").alias("m")).first()
        return 0 if row["m"] is None else int(row["m"])

    def last_committed_batch(self) -> int:
        """The highest committed batch id, -1 when none (one small aggregate)."""
        if not self.has_commits():
            return -1
        row = self.changes("commits").agg(F.max("batch_id").alias("m")).first()
        return -1 if row["m"] is None else int(row["m"])

    def committed(self, batch_id: int) -> BatchResult | None:
        """The recorded result of a batch that has committed."""
        if not self.has_commits():
            return None
        row = self.changes("commits").where(F.col("batch_id") == batch_id).first()
        return None if row is None else BatchResult(**{f.name: row[f.name] for f in dataclasses.fields(BatchResult)})

    # -- writes -----------------------------------------------------------
    def write_change(self, name: str, df: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in CHANGE_SCHEMAS[name].fields if f.name != "batch_id"]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def unused_batch(self) -> int:
        """An id above those of all batches, also of stopped ones that left folders behind."""
        used = [int(folder.removeprefix("batch_id=")) for name in ("progress", *CHANGE_SCHEMAS)
                for folder in _subfolders(self.spark, self.path(name))]
        return max(used + [self.last_committed_batch()]) + 1

    def write_batches(self, name: str, df: DataFrame, path: str | None = None) -> None:
        """Write rows of several new batches, named by ``_batch``, to the folder of each."""
        cols = [f.name for f in (CHANGE_SCHEMAS | {"progress": _PROGRESS})[name].fields if f.name != "batch_id"]
        (df.select(*cols, F.col("_batch").alias("batch_id")).repartition("batch_id")
         .write.mode("append").partitionBy("batch_id").parquet(path or self.path(name)))

    def commit_batches(self, rows: DataFrame, first: int, last: int, work: str) -> None:
        """Commit the batches ``first`` to ``last`` in this order, so that a stop leaves the earlier ones committed."""
        self.write_batches("commits", rows, f"{work}/commits")
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.path("commits")).getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.mkdirs(path(self.path("commits")))
        for folder in (f"commits/batch_id={batch_id}" for batch_id in range(first, last + 1)):
            if not fs.rename(path(f"{work}/{folder}"), path(self.path(folder))):
                raise OSError(f"{folder} could not be moved into the store")


def _utc(time: dt.datetime) -> dt.datetime:
    """A collected timestamp, which comes in the machine's time zone, with its zone."""
    return time.astimezone(UTC)


def _live(version: Row | None) -> Column | None:
    """Which commit rows belong to batches whose raw rows are in that version of the log."""
    if version is None:
        return None
    live = F.col("batch_id") >= version["run_start"]
    if version["deleted_before"]:
        live = live & ((F.col("batch_id") > version["through_batch"]) | (F.col("started_at") >= F.lit(_utc(version["deleted_before"]))))
    return live


def _arrival():
    return F.struct("_file", "_line")


def _of_batch(stored: DataFrame, batch: DataFrame, key: str, batch_key: str | None = None) -> DataFrame:
    """The ``stored`` rows whose ``key`` occurs in ``batch``.

    The keys of a small batch travel to the stored rows, which need no shuffle;
    only what they match takes part in later joins and aggregates.
    """
    keys = batch.select(F.col(batch_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return stored.join(keys, key, "left_semi")


def validate_events(events: DataFrame, store: IngestStore, batch_id: int, work: str,
                    custom_types: tuple[str, ...] = ()) -> DataFrame:
    """Decoded events with typed fields and ``reasons`` (empty when accepted).

    Reasons: ``offset_not_integer``, ``event_id_not_uuid``,
    ``event_type_missing``, ``ts_invalid``, ``event_id_reused`` (the id was
    first seen under another offset, in the raw log or else in this run), the payload rules of
    :func:`payload_reasons`, and ``order_missing`` for a line, payment or
    named feedback whose order is in neither the orders table, an
    ``order_created`` event of the raw log, nor an earlier accepted event.
    Events of ``custom_types`` are checked only on their envelope.  The folder
    ``work`` takes a table that the result reads.
    """
    env_rules = [
        F.when(F.col("offset").isNull(), F.lit("offset_not_integer")),
        F.when(F.col("event_id").isNull() | ~is_uuid(F.col("event_id")), F.lit("event_id_not_uuid")),
        F.when(F.col("event_type").isNull() | (F.trim("event_type") == ""), F.lit("event_type_missing")),
        F.when(F.col("ts").isNull(), F.lit("ts_invalid")),
    ]
    builtin = F.col("event_type").isin(*KNOWN_TYPES) & ~F.col("event_type").isin(*custom_types) \
        if custom_types else F.col("event_type").isin(*KNOWN_TYPES)
    # Parse, type and check each event's own fields once, into a working table;
    # the lookups below scan it instead of repeating the JSON work.
    typed = with_typed_payload(events if "_batch" in events.columns else events.withColumn("_batch", F.lit(batch_id).cast("bigint")))
    typed = typed.select("*", F.lower("event_id").alias("_eid"),
                         F.array_compact(F.array(*env_rules)).alias("_env"),
                         F.when(builtin, payload_reasons()).otherwise(
                             F.array().cast("array<string>")).alias("_payload"))
    typed.write.parquet(f"{work}/typed")
    ev = store.spark.read.parquet(f"{work}/typed")

    # Event ids: the offset an id had first holds, in the raw log or else in this run.
    history = _of_batch(store.changes("seen_ids", batch_id, F.col("batch_id") >= store.run()[1]).drop("batch_id"), ev, "eid", "_eid")
    seen = (history.unionByName(_seen_pairs(ev).drop("_batch")).groupBy("eid")
            .agg(F.min_by("off", F.struct("first_batch", "_file", "_line")).alias("_seen")))
    stored = (_of_batch(store.raw_log(batch_id).select(F.lower("event_id").alias("eid"), "event_offset"), ev, "eid", "_eid")
              .groupBy("eid").agg(F.min("event_offset").alias("_stored")))
    ids = seen.join(stored, "eid", "left").select(F.col("eid").alias("_eid"), F.coalesce("_stored", "_seen").alias("_first"))
    ev = left_join_keyed(ev, ids, "_eid")
    reused = F.col("_first") != F.col("offset")
    ev = ev.withColumn("_idr", F.when(F.coalesce(reused, F.lit(False)), F.array(F.lit("event_id_reused")))
                       .otherwise(F.array().cast("array<string>")))
    ev = ev.withColumn("_own", F.concat("_env", "_payload", "_idr"))

    # Foreign keys: known orders before the batch, or an earlier accepted creation.
    known = (_of_batch(store.known_orders(batch_id), ev, "order_id", "f_order_id")
             .select(F.col("order_id").alias("f_order_id"), F.lit(True).alias("_known"))
             .distinct())
    created_here = (ev.where((F.col("event_type") == "order_created") & (F.size("_own") == 0)
                             & F.col("f_order_id").isNotNull())
                    .groupBy("f_order_id").agg(F.min(_arrival()).alias("_created_at_arr")))
    needs_order = F.col("event_type").isin("order_item_added", "payment_captured") | (
        (F.col("event_type") == "feedback_submitted") & F.col("f_order_id").isNotNull())
    if custom_types:
        needs_order = needs_order & ~F.col("event_type").isin(*custom_types)
    ev = left_join_keyed(left_join_keyed(ev, known, "f_order_id"), created_here, "f_order_id")
    fk_ok = F.coalesce(F.col("_known"), F.lit(False)) | (F.col("_created_at_arr") < _arrival())
    missing = needs_order & F.col("f_order_id").isNotNull() & ~fk_ok
    ev = ev.withColumn("reasons", F.concat(
        "_own", F.when(missing, F.array(F.lit("order_missing"))).otherwise(F.array().cast("array<string>"))))
    return ev.drop("_env", "_payload", "_idr", "_own", "_first", "_known", "_created_at_arr")


def _seen_pairs(ev: DataFrame) -> DataFrame:
    return (ev.where(F.col("_eid").isNotNull() & F.col("offset").isNotNull())
            .groupBy(F.col("_eid").alias("eid"), F.col("offset").alias("off"), "_batch")
            .agg(F.min(_arrival()).alias("_a"))
            .select("eid", "off", F.col("_batch").alias("first_batch"), "_batch",
                    F.col("_a._file").alias("_file"), F.col("_a._line").alias("_line")))


def _first_by_arrival(df: DataFrame, key: str, cols: list) -> DataFrame:
    """First row per ``key`` in arrival order (``min_by``, combined map-side)."""
    row = F.struct(*cols, F.col("_file"), F.col("_line"), F.col("_batch"))
    return (df.groupBy(key).agg(F.min_by(row, _arrival()).alias("_w"))
            .select(key, "_w.*"))


def apply_batch(store: IngestStore, events: DataFrame, batch_id: int, *,
                violations: DataFrame | None = None, user: str = "tillflow",
                write_time: dt.datetime | None = None, on_violation: str = "quarantine",
                handlers: dict[str, Handler] | None = None, last_batch: int | None = None) -> BatchResult | None:
    """Apply one batch of decoded events to the store, all or nothing.

    ``events`` are decoded envelopes with ``capture_file`` and ``line_no``;
    ``violations`` are non-object data lines of the same batch.  In
    ``fail`` mode a rejected event raises :class:`IngestRejected` before
    anything is written; in ``quarantine`` mode rejected events go whole to
    the quarantine table.  ``handlers`` replace the built-in normalisation of
    chosen event types; their output tables land under ``custom/<name>``.
    A batch that has committed is left alone: its recorded result is returned.

    With ``last_batch``, the new batches ``batch_id`` to ``last_batch`` are applied by the same
    few jobs, with the changes and commit rows that they would leave one after another.  The
    column ``_batch`` of ``events`` and ``violations`` names each row's batch; batches follow
    one another in arrival order.  Custom handlers and ``fail`` mode take one batch at a time.
    Returns None then; the commit rows hold the results.
    """
    if last_batch is not None and (handlers or on_violation == "fail"):
        raise ValueError("custom handlers and fail mode take one batch at a time")
    if on_violation not in ("quarantine", "fail"):
        raise ValueError("on_violation must be 'quarantine' or 'fail'")
    if last_batch is None and (done := store.committed(batch_id)) is not None:
        return done
    started = time.time()
    spark = store.spark
    store.initialise()
    handlers = handlers or {}
    now = write_time or dt.datetime.now(UTC)
    ts = F.lit(now).cast("timestamp")
    ev = (events.withColumnRenamed("capture_file", "_file").withColumnRenamed("line_no", "_line"))
    ev = ev.withColumn("capture_file", F.col("_file")).withColumn("line_no", F.col("_line"))
    # The validated batch is written once and read back: later steps start from a
    # Parquet scan instead of the validation lineage, which also survives lost executors.
    # Both working tables go once the batch is done.
    work = f"{store.path('work')}/{uuid.uuid4().hex}"
    handles = []
    try:
        # Counts are taken while the tables are written, not by jobs of their own.
        seen, added, changed, reported = (Observation() for _ in range(4))
        (validate_events(ev, store, batch_id, work, tuple(handlers))
         .observe(seen, F.count("*").alias("n"), F.count_if(F.size("reasons") > 0).alias("bad"),
                  F.count_if((F.size("reasons") == 0) & ~F.col("event_type").isin(*KNOWN_TYPES, *handlers)).alias("unknown"),
                  F.max("_file").alias("last_file"), F.max_by("_line", _arrival()).alias("last_line"))
         .write.parquet(f"{work}/validated"))
        checked = spark.read.parquet(f"{work}/validated")
        rejected = checked.where(F.size("reasons") > 0)
        counts = seen.get
        if counts["unknown"]:
            log.warning("batch %s: %s events of unknown types go to the raw log only", batch_id, counts["unknown"])
        n_events, n_rejected = int(counts["n"]), int(counts["bad"])
        if violations is None:
            violations = spark.createDataFrame([], CHANGE_SCHEMAS["violations"])
        if on_violation == "fail" and (n_viol := violations.count()) + n_rejected:
            raise IngestRejected(f"batch {batch_id}: {n_rejected} rejected events, "
                                 f"{n_viol} non-object data lines; nothing written")
        acc = checked.where(F.size("reasons") == 0)

        # Raw log: first arrival per new offset.
        raw_before = store.raw_log(batch_id)
        new_raw = (_first_by_arrival(acc, "offset", ["event_id", "event_type", "ts", "partition_key",
                                                     "payload"])
                   .join(_of_batch(raw_before.select(F.col("event_offset").alias("offset")), acc, "offset"),
                         "offset", "left_anti")
                   .select(F.col("offset").alias("event_offset"), "event_id", "event_type", "ts",
                           "partition_key", F.coalesce("payload", F.lit("{}")).alias("payload"),
                           ts.alias("ingested_at"), F.lit(user).alias("ingested_by"), "_batch"))

        builtin = acc.where(~F.col("event_type").isin(*handlers)) if handlers else acc
        # Orders: first creation of an order id not yet present.
        present = _of_batch(store.order_attributes(batch_id).withColumn("f_order_id", F.lower("order_id")),
                            builtin, "f_order_id")
        present_ids = present.select("f_order_id").distinct()
        creations = builtin.where(F.col("event_type") == "order_created")
        new_orders = (_first_by_arrival(creations, "f_order_id",
                                        ["f_visit_id", "f_service_type", "f_order_ts", "f_location_code"])
                      .join(present_ids, "f_order_id", "left_anti")
                      .select(F.col("f_order_id").alias("order_id"), F.col("f_visit_id").alias("visit_id"),
                              F.col("f_service_type").alias("service_type"),
                              F.col("f_order_ts").alias("order_ts"),
                              F.col("f_location_code").alias("location_code"),
                              ts.alias("created_at"), ts.alias("updated_at"), "_file", "_line", "_batch")
                      .persist(StorageLevel.MEMORY_AND_DISK))
        handles.append(new_orders)

        # Money: payment events for an order present at that point.
        pays = builtin.where(F.col("event_type") == "payment_captured")
        attrs_before = present.select("f_order_id", "visit_id", "service_type",
                                      "order_ts", "location_code", "created_at",
                                      F.lit(None).cast("struct<_file:string,_line:bigint>").alias("_ins"))
        attrs_new = new_orders.select(F.col("order_id").alias("f_order_id"), "visit_id", "service_type",
                                      "order_ts", "location_code", "created_at",
                                      F.struct("_file", "_line").alias("_ins"))
        attrs = attrs_before.unionByName(attrs_new)
        applied = (pays.join(attrs, "f_order_id")
                   .where(F.col("_ins").isNull() | (F.col("_ins") < _arrival())))
        money = applied.select(F.col("f_order_id").alias("order_id"),
                               *[F.col(f"f_{m}").alias(m) for m in MONEY],
                               ts.alias("updated_at"), "_file", "_line", "_batch")

        def first_new(etype, key, cols, existing):
            rows = builtin.where(F.col("event_type") == etype)
            return (_first_by_arrival(rows, key, cols)
                    .join(_of_batch(existing, rows, key), key, "left_anti"))

        items = first_new("order_item_added", "f_order_item_id",
                          ["f_order_id", "f_menu_item_id", "f_category", "f_item_name", "f_unit_price",
                           "f_qty", "f_extended_price"],
                          store.table("order_items", batch_id).select(
                              F.col("order_item_id").alias("f_order_item_id")))
        items = items.select(F.col("f_order_item_id").alias("order_item_id"),
                             F.col("f_order_id").alias("order_id"),
                             F.col("f_menu_item_id").alias("menu_item_id"),
                             F.col("f_category").alias("category"), F.col("f_item_name").alias("item_name"),
                             F.col("f_unit_price").alias("unit_price"), F.col("f_qty").alias("qty"),
                             F.col("f_extended_price").alias("extended_price"), ts.alias("created_at"), "_batch")
        payments = first_new("payment_captured", "f_payment_id",
                             ["f_order_id", "f_method", "f_provider", "f_amount", "f_auth_code"],
                             store.table("payments", batch_id).select(
                                 F.col("payment_id").alias("f_payment_id")))
        payments = payments.select(F.col("f_payment_id").alias("payment_id"),
                                   F.col("f_order_id").alias("order_id"), F.col("f_method").alias("method"),
                                   F.col("f_provider").alias("provider"), F.col("f_amount").alias("amount"),
                                   F.col("f_auth_code").alias("auth_code"), ts.alias("processed_at"),
                                   "_file", "_line", "_batch").persist(StorageLevel.MEMORY_AND_DISK)
        handles.append(payments)
        feedback = first_new("feedback_submitted", "f_feedback_id",
                             ["f_order_id", "f_customer_id", "f_rating", "f_nps", "f_comment",
                              "f_created_ts"],
                             store.table("feedback", batch_id).select(
                                 F.col("feedback_id").alias("f_feedback_id")))
        feedback = feedback.select(F.col("f_feedback_id").alias("feedback_id"),
                                   F.col("f_order_id").alias("order_id"),
                                   F.col("f_customer_id").alias("customer_id"),
                                   F.col("f_rating").alias("rating"), F.col("f_nps").alias("nps"),
                                   F.col("f_comment").alias("comment"),
                                   F.col("f_created_ts").alias("created_ts"), ts.alias("processed_at"), "_batch")

        # Change log: order inserts, money updates, payment inserts.
        def audit_rows(df, step, op, table, image):
            return df.select("_batch", F.col("_file"), F.col("_line"), F.lit(step).alias("_step"),
                             ts.alias("timestamp"), F.lit(user).alias("user_name"),
                             F.lit(op).alias("operation"), F.lit(table).alias("table_name"),
                             F.col("order_id").alias("record_id"),
                             F.lit(None).cast("string").alias("old_values"), image.alias("new_values"),
                             F.lit(None).cast("string").alias("details"))
        ins = new_orders.select("order_id", "visit_id", "service_type", "order_ts", "location_code",
                                *[F.lit(None).cast("decimal(10,2)").alias(m) for m in MONEY],
                                "created_at", "updated_at", "_file", "_line", "_batch")
        upd = applied.select(F.col("f_order_id").alias("order_id"), "visit_id", "service_type",
                             "order_ts", "location_code", *[F.col(f"f_{m}").alias(m) for m in MONEY],
                             "created_at", ts.alias("updated_at"), "_file", "_line", "_batch")
        changes = (audit_rows(ins, 0, "INSERT", ORDERS_TABLE, row_image(ORDER_IMAGE_FIELDS))
                   .unionByName(audit_rows(upd, 1, "UPDATE", ORDERS_TABLE, row_image(ORDER_IMAGE_FIELDS)))
                   .unionByName(audit_rows(payments, 2, "INSERT", PAYMENTS_TABLE,
                                           row_image(PAYMENT_IMAGE_FIELDS))))
        max_id = store.audit_max_id(batch_id)
        numbered, tagged = with_sequence(changes, ["_file", "_line", "_step"], "id", start=max_id + 1)
        handles.append(tagged)

        quarantine = rejected.select("capture_file", "line_no", "offset", "event_id", "event_type",
                                     "reasons", "_batch")
        order_index = (acc.where(F.col("event_type") == "order_created")
                       .select(F.col("f_order_id").alias("order_id"), "_batch")
                       .where(F.col("order_id").isNotNull()).distinct())

        # Write every change table (independent jobs, run concurrently), then the commit row.
        rows = F.count(F.lit(1)).alias("n")
        writes = {
            "raw": new_raw.observe(added, rows), "order_inserts": new_orders, "order_money": money,
            "order_items": items, "payments": payments, "feedback": feedback, "audit": numbered.observe(changed, rows),
            "quarantine": quarantine,
            "violations": violations.observe(reported, rows),
            "seen_ids": _seen_pairs(checked), "order_index": order_index,
        }
        custom = [(f"{store.path('custom')}/{name}/batch_id={batch_id}", out)
                  for etype, handler in handlers.items()
                  for name, out in handler(acc.where(F.col("event_type") == etype)).items()]
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            write = store.write_batches if last_batch is not None else lambda name, df: store.write_change(name, df, batch_id)
            futures = [pool.submit(write, name, df) for name, df in writes.items()]
            futures += [pool.submit(lambda p, d: d.write.mode("overwrite").parquet(p), path, out)
                        for path, out in custom]
            for f in futures:
                f.result()
        elapsed = time.time() - started
        if last_batch is not None:
            rows = _commit_rows(store, checked, batch_id, last_batch, max_id).select(
                "*", F.lit(elapsed / (last_batch - batch_id + 1)).alias("execution_time_seconds"), ts.alias("started_at"),
                F.lit(dt.datetime.now(UTC)).alias("committed_at"))
            store.commit_batches(rows, batch_id, last_batch, work)
            store._committed = True
            if n_rejected:
                log.warning("batches %s to %s: %s events quarantined", batch_id, last_batch, n_rejected)
            return None
        result = BatchResult(batch_id, n_events + reported.get["n"], n_rejected, added.get["n"], elapsed, n_events,
                             int(counts["unknown"]), counts["last_file"], counts["last_line"])
        row = dataclasses.asdict(result) | {"started_at": now, "audit_max_id": max_id + changed.get["n"], "committed_at": dt.datetime.now(UTC)}
        fields = CHANGE_SCHEMAS["commits"].fields[:-1]
        commit = spark.createDataFrame([tuple(row[f.name] for f in fields)], T.StructType(fields))
        store.write_change("commits", commit, batch_id)
        store._committed = True
        if n_rejected:
            log.warning("batch %s: %s events quarantined", batch_id, n_rejected)
        return result
    finally:
        for h in handles:
            h.unpersist()
        remove_work_dir(spark, work)


def _commit_rows(store: IngestStore, checked: DataFrame, first: int, last: int, audit_max_id: int) -> DataFrame:
    """Counts and last event of each of the batches ``first`` to ``last``, whose changes are written."""
    def written(name: str, value: Column) -> DataFrame:
        rows = store.spark.read.schema(CHANGE_SCHEMAS[name]).parquet(store.path(name))
        return rows.where(F.col("batch_id").between(first, last)).groupBy(F.col("batch_id").alias("_batch")).agg(value)
    events = checked.groupBy("_batch").agg(
        F.count("*").alias("events"), F.count_if(F.size("reasons") > 0).alias("events_rejected"),
        F.count_if((F.size("reasons") == 0) & ~F.col("event_type").isin(*KNOWN_TYPES)).alias("unknown_type_events"),
        F.max("_file").alias("last_file"), F.max_by("_line", _arrival()).alias("last_line_no"))
    rows = store.spark.range(first, last + 1).withColumnRenamed("id", "_batch").join(events, "_batch", "left")
    for name, value in {"raw": F.count("*").alias("raw_rows_added"), "violations": F.count("*").alias("reported"),
                        "audit": F.max("id").alias("audit_max_id")}.items():
        rows = rows.join(written(name, value), "_batch", "left")
    so_far = F.max("audit_max_id").over(Window.orderBy("_batch"))          # one row per batch
    return (rows.withColumn("audit_max_id", F.coalesce(so_far, F.lit(audit_max_id)))
            .fillna(0, ["events", "events_rejected", "unknown_type_events", "raw_rows_added", "reported"])
            .withColumn("events_processed", F.col("events") + F.col("reported")))


def ingest_capture(spark: SparkSession, base_root: str, store_root: str, lines: DataFrame | None = None,
                   **kwargs) -> IngestStore:
    """Batch ingest of the whole landed capture as one batch after the last committed one."""
    store = IngestStore(spark, base_root, store_root)
    ingest_lines(store, store.base("sse_capture") if lines is None else lines, **kwargs)
    return store


def ingest_lines(store: IngestStore, lines: DataFrame, **kwargs) -> BatchResult:
    """Ingest all ``lines`` as one batch after the last committed one."""
    return apply_batch(store, decode_capture(lines), store.last_committed_batch() + 1,
                       violations=capture_violations(lines), **kwargs)


def _capture_rows(lines: DataFrame) -> DataFrame:
    """Decoded events, non-object data lines and each file's last line, told apart by ``kind``, which sorts in this order: end, event, violation."""
    ends = lines.groupBy("capture_file").agg(F.max("line_no").alias("line_no"))
    return (decode_capture(lines).withColumn("kind", F.lit("event"))
            .unionByName(capture_violations(lines).withColumn("kind", F.lit("violation")), allowMissingColumns=True)
            .unionByName(ends.withColumn("kind", F.lit("end")), allowMissingColumns=True))


def _ingest_rows(store: IngestStore, rows: DataFrame, first: int, last: int, **kwargs) -> None:
    """Ingest :func:`_capture_rows` whose ``_batch`` is one of the new batches ``first`` to ``last``, and enter their files in the ledger."""
    store.write_batches("progress", rows.groupBy("capture_file", "_batch").agg(F.max("line_no").alias("line_no")))
    events = rows.where("kind = 'event'").drop("kind", "data", "reason")
    violations = rows.where("kind = 'violation'").select("capture_file", "line_no", "data", "reason", "_batch")
    apply_batch(store, events, first, violations=violations, last_batch=last, **kwargs)


def ingest_files(store: IngestStore, lines: DataFrame, **kwargs) -> None:
    """Ingest all ``lines`` with one batch per capture file, in the order of their names."""
    first = store.unused_batch()
    files, tagged = with_sequence(lines.select("capture_file").distinct(), ["capture_file"], "_batch", start=first)
    try:
        last = files.agg(F.max("_batch")).first()[0]
        if last is not None:
            _ingest_rows(store, _capture_rows(lines).join(files, "capture_file"), first, last, **kwargs)
    finally:
        tagged.unpersist()


def _ingest_runs(store: IngestStore, lines: DataFrame, max_events: int, **kwargs) -> bool:
    """Ingest every line left, in batches that each end with the ``max_events``-th event after the last batch; False when none is left.

    A batch takes the lines that a run of :func:`bounded_run` would take, the last one also
    the lines after the last event.
    """
    left = _lines_left(store, lines, store.last_committed_batch())
    if left is None:
        return False
    store.initialise()
    first, work, place = store.unused_batch(), f"{store.path('work')}/{uuid.uuid4().hex}", ["capture_file", "line_no", "kind"]
    try:
        # Events before a row: those of earlier parts, and those before it in its own part of the sorted rows.
        (_capture_rows(left).repartitionByRange(*place).withColumn("_part", F.spark_partition_id())
         .write.parquet(f"{work}/rows"))
        rows = store.spark.read.parquet(f"{work}/rows")
        is_event, before = F.count_if(F.col("kind") == "event"), (Window.unboundedPreceding, -1)
        parts = rows.groupBy("_part").agg(is_event.alias("_n")).withColumn(
            "_earlier", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*before)), F.lit(0))).drop("_n")
        total = rows.agg(is_event).first()[0]
        last = first + max(0, total - 1) // max_events
        number = F.col("_earlier") + is_event.over(Window.partitionBy("_part").orderBy(*place).rowsBetween(*before))
        placed = (rows.join(F.broadcast(parts), "_part")
                  .withColumn("_batch", F.least(F.floor(number / max_events) + first, F.lit(last)).cast("bigint")).drop("_part", "_earlier"))
        _ingest_rows(store, placed, first, last, **kwargs)
    finally:
        remove_work_dir(store.spark, work)
    return True


def bounded_run(spark: SparkSession, base_root: str, store_root: str, lines: DataFrame,
                max_events: int = 5000, batch_size: int = BATCH_SIZE, time_limit_s: float | None = None,
                slice_events: int = 1000, **kwargs) -> tuple[IngestStore, BatchResult | None]:
    """One scheduled run: ingest at most ``max_events`` decoded capture events that no run has taken yet.

    A ledger in the store holds up to which line each capture file was taken, so
    a file that lands late under an earlier name is read as well.  The run takes the
    next events in arrival order and every line before the last of them, or every
    line left when there are no more events.  With ``time_limit_s`` it works in slices
    of ``slice_events``, each a batch of its own, and starts none after that many
    seconds; the first is always done.  A slice's ledger rows are written before it and
    count only once it has committed, so a run stopped at any point loses or repeats
    nothing.  Returns the store and the counts of the run (None when nothing was left).
    """
    store = IngestStore(spark, base_root, store_root)
    store.initialise()
    began, results, taken = time.monotonic(), [], 0
    while taken < max_events:
        size = max_events if time_limit_s is None else min(slice_events, max_events - taken)
        result = _ingest_next(store, lines, size, **kwargs)
        if result is None:
            break
        results.append(result)
        taken += result.events
        if time_limit_s is None or time.monotonic() - began >= time_limit_s:
            break
    return store, _total(results)


def _total(results: list[BatchResult]) -> BatchResult | None:
    if not results:
        return None
    last = next((r for r in reversed(results) if r.last_file is not None), results[-1])
    summed = ("events_processed", "events_rejected", "raw_rows_added", "execution_time_seconds", "events", "unknown_type_events")
    return dataclasses.replace(last, batch_id=results[-1].batch_id, **{f: sum(getattr(r, f) for r in results) for f in summed})


def _ingest_next(store: IngestStore, lines: DataFrame, max_events: int, **kwargs) -> BatchResult | None:
    """Ingest the next ``max_events`` events that the ledger does not hold as one batch."""
    done = store.last_committed_batch()
    left = _lines_left(store, lines, done)
    if left is None:
        return None
    order = ["capture_file", "line_no"]
    # The last event to take, and one more if there are others after it.
    ends = decode_capture(left).select(*order).orderBy(*order).limit(max_events + 1).offset(max_events - 1).collect()
    if len(ends) == 2:
        left = left.where(F.struct(*order) <= F.struct(F.lit(ends[0]["capture_file"]).alias("capture_file"),
                                                       F.lit(ends[0]["line_no"]).cast("bigint").alias("line_no")))
    enter_files(store, left, done + 1)
    return apply_batch(store, decode_capture(left), done + 1, violations=capture_violations(left), **kwargs)


def enter_files(store: IngestStore, lines: DataFrame, batch_id: int) -> None:
    """Write the ledger rows of a batch: its capture files, each with the last line taken.  They count once it has committed."""
    (lines.groupBy("capture_file").agg(F.max("line_no").alias("line_no"))
     .write.mode("overwrite").parquet(f"{store.path('progress')}/batch_id={batch_id}"))


def delivery_audit(store: IngestStore) -> DataFrame:
    """Per capture file and the committed batch that held it: the change-log rows written for the file's events.

    Files without such rows are listed with counts of 0.  ``batch_no`` numbers the batches from 1.
    """
    batches = store.changes("commits").select(
        "batch_id", "committed_at", F.row_number().over(Window.orderBy("batch_id")).alias("batch_no"))
    files = store.spark.read.schema(_PROGRESS).parquet(store.path("progress")).select("capture_file", "batch_id")
    kinds = {"order_inserts": ("INSERT", ORDERS_TABLE), "order_updates": ("UPDATE", ORDERS_TABLE),
             "payment_inserts": ("INSERT", PAYMENTS_TABLE)}
    written = store.changes("audit").groupBy("batch_id", F.col("_file").alias("capture_file")).agg(
        F.count("*").alias("audit_rows"),
        *(F.count_if((F.col("operation") == op) & (F.col("table_name") == table)).alias(n) for n, (op, table) in kinds.items()),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("audit_rows", *kinds)]
    return (files.join(batches, "batch_id").join(written, ["batch_id", "capture_file"], "left")
            .select("capture_file", "batch_no", "committed_at", *counts, "first_id", "last_id")
            .orderBy("batch_no", "capture_file"))


def _lines_left(store: IngestStore, lines: DataFrame, done: int) -> DataFrame | None:
    """The lines of this run's capture that no committed batch has taken, or None.

    Which files are open is read from the file and line columns alone.  Files before the
    first open one are skipped by the scan, as names sort in landing order but for late ones.
    """
    if not table_exists(store.spark, store.path("progress")):
        return None if lines.isEmpty() else lines
    taken = (store.spark.read.schema(_PROGRESS).parquet(store.path("progress"))
             .where(F.col("batch_id").between(store.run()[1], done))
             .join(store.changes("commits").select("batch_id"), "batch_id", "left_semi")
             .groupBy("capture_file").agg(F.max("line_no").alias("_taken")))
    new = F.col("_taken").isNull() | (F.col("line_no") > F.col("_taken"))
    first = (lines.groupBy("capture_file").agg(F.max("line_no").alias("line_no")).join(taken, "capture_file", "left")
             .where(new).agg(F.min("capture_file").alias("first")).first()["first"])
    if first is None:
        return None
    return (lines.where(F.col("capture_file") >= first).join(taken, "capture_file", "left").where(new)
            .select(*lines.columns))


def catch_up(spark: SparkSession, base_root: str, store_root: str, lines: DataFrame,
             max_events: int = 1000, **kwargs) -> tuple[IngestStore, DataFrame]:
    """Consecutive bounded runs until no line of the capture is left; the store, and one row per run that had events.

    Runs that nothing can end early are known beforehand and applied together, each as a batch
    of its own.  With a time limit, custom handlers or in ``fail`` mode they are made one by one.
    """
    schema = ("run_no int, events bigint, rejected bigint, raw_rows_added bigint, unknown_type_events bigint, "
              "last_file string, last_line_no bigint")
    if kwargs.get("time_limit_s") is None and not kwargs.get("handlers") and kwargs.get("on_violation") != "fail":
        settings = {k: v for k, v in kwargs.items() if k in ("user", "write_time", "on_violation")}
        store = IngestStore(spark, base_root, store_root)
        before = store.last_committed_batch()
        while _ingest_runs(store, lines, max_events, **settings):
            pass
        runs = store.changes("commits").where((F.col("batch_id") > before) & (F.col("events") > 0))
        return store, runs.select(F.row_number().over(Window.orderBy("batch_id")).alias("run_no"), "events",
                                  F.col("events_rejected").alias("rejected"), "raw_rows_added", "unknown_type_events",
                                  "last_file", "last_line_no")
    runs, more = [], True
    while more:
        store, result = bounded_run(spark, base_root, store_root, lines, max_events, **kwargs)
        more = result is not None
        if more and result.events:
            runs.append((len(runs) + 1, result.events, result.events_rejected, result.raw_rows_added,
                         result.unknown_type_events, result.last_file, result.last_line_no))
    return store, spark.createDataFrame(runs, schema)


# Stands for the time at which a raw row without an ingestion time would expire.
_NO_EXPIRY = dt.datetime(9999, 1, 1, tzinfo=UTC)
_DAY = T.StructType([T.StructField("path", T.StringType()), T.StructField("first", T.TimestampType()),
                     T.StructField("last", T.TimestampType()), T.StructField("rows", T.LongType())])
_RAW_VERSION = T.StructType([T.StructField("version", T.LongType()), T.StructField("partitions", T.ArrayType(_DAY)),
                             T.StructField("through_batch", T.LongType()), T.StructField("deleted_before", T.TimestampType()),
                             T.StructField("run", T.LongType()), T.StructField("run_start", T.LongType())])
_PROGRESS = T.StructType([T.StructField("capture_file", T.StringType()),
                          T.StructField("line_no", T.LongType()),
                          T.StructField("batch_id", T.LongType())])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished Parquet file lies at or below ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.listFiles(folder, True) if fs.exists(folder) else None
    while files is not None and files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith("part-") and "/_temporary/" not in file.toString():
            return True
    return False


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none when it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()] if fs.exists(folder) else []
    return [name for name in names if not name.startswith(("_", "."))]


def event_id_conflicts(events: DataFrame, raw: DataFrame) -> DataFrame:
    """Capture events reusing an event id stored or seen earlier under another offset.

    Events without an offset are left out (the ingest rejects them anyway).
    ``first_offset`` is the stored offset of the id, else the offset of its
    earliest capture appearance.  The same id under the same offset again is
    a redelivery and is not reported.  Built from aggregates over
    (id, offset) pairs, so a much-repeated id never sorts as one group.
    """
    ev = (events.where(F.col("event_id").isNotNull() & F.col("offset").isNotNull())
          .withColumn("eid", F.lower("event_id"))
          .withColumn("_arr", F.struct("capture_file", "line_no")))
    pairs = (ev.where(F.col("offset").isNotNull()).groupBy("eid", F.col("offset").alias("off"))
             .agg(F.min("_arr").alias("_first")))
    firsts = pairs.groupBy("eid").agg(F.min_by("off", "_first").alias("_o1"))
    seconds = (pairs.join(firsts, "eid").where(F.col("off") != F.col("_o1"))
               .groupBy("eid").agg(F.min("_first").alias("_a2")))
    stored = (raw.select(F.lower("event_id").alias("eid"), "event_offset")
              .join(ev.select("eid").distinct(), "eid", "left_semi")
              .groupBy("eid").agg(F.min("event_offset").alias("_smin"),
                                  F.max("event_offset").alias("_smax")))
    j = ev.join(firsts, "eid", "left").join(seconds, "eid", "left").join(stored, "eid", "left")
    conflict = (F.col("_smin").isNotNull() & ((F.col("_smin") != F.col("offset"))
                                              | (F.col("_smax") != F.col("offset")))) \
        | (F.col("_o1") != F.col("offset")) | (F.col("_a2") < F.col("_arr"))
    return (j.where(F.coalesce(conflict, F.lit(False)))
            .select("capture_file", "line_no", "offset", "event_id",
                    F.coalesce("_smin", "_o1").alias("first_offset")))


EVENT_ID_CONFLICTS_SQL = """
WITH l AS (
  SELECT DISTINCT capture_file, line_no, substr(regexp_replace(line, '\r$', ''), 7) AS body
  FROM sse_capture WHERE starts_with(regexp_replace(line, '\r$', ''), 'data: ')),
e AS (
  SELECT capture_file, line_no,
         CASE WHEN json_type(body, '$.offset') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.offset') AS BIGINT) END AS "offset",
         CASE WHEN json_type(body, '$.event_id') = 'VARCHAR'
              THEN json_extract_string(body, '$.event_id') END AS event_id
  FROM l WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0),
ev AS (SELECT *, lower(event_id) AS eid FROM e WHERE event_id IS NOT NULL AND "offset" IS NOT NULL),
stored AS (SELECT lower(event_id) AS eid, min(event_offset) AS smin, max(event_offset) AS smax
           FROM events_raw GROUP BY 1),
firsts AS (SELECT eid, arg_min("offset", capture_file || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0'))
                  AS o1 FROM ev GROUP BY eid)
SELECT ev.capture_file, ev.line_no, ev."offset", ev.event_id,
       coalesce(s.smin, f.o1) AS first_offset
FROM ev LEFT JOIN stored s ON s.eid = ev.eid LEFT JOIN firsts f ON f.eid = ev.eid
WHERE (s.eid IS NOT NULL AND (s.smin <> ev."offset" OR s.smax <> ev."offset"))
   OR EXISTS (SELECT 1 FROM ev e2 WHERE e2.eid = ev.eid AND e2."offset" <> ev."offset"
              AND (e2.capture_file < ev.capture_file
                   OR (e2.capture_file = ev.capture_file AND e2.line_no < ev.line_no)))
"""
