"""Ingestion health and raw-log monitoring.

Trailing-window filters compare ``ingested_at`` with a timestamp literal, so
they reach the Parquet scan as pushed filters and row groups outside the
window are skipped.  One-row reports are global aggregates.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.time import utc_date, utc_trunc
from tillflow.schemas import TARGET_TABLE

log = logging.getLogger(__name__)


def ingested_since(raw: DataFrame, as_of: dt.datetime, lookback: dt.timedelta,
                   inclusive: bool) -> DataFrame:
    """Raw rows ingested after ``as_of - lookback`` (``>=`` when inclusive, else ``>``)."""
    bound = F.lit(as_of - lookback)
    ts = F.col("ingested_at")
    return raw.where(ts >= bound if inclusive else ts > bound)


def latest_offset(raw: DataFrame) -> DataFrame:
    """One row: the highest stored offset, 0 for an empty log."""
    return raw.agg(F.coalesce(F.max("event_offset"), F.lit(0)).cast("bigint").alias("latest_offset"))


LATEST_OFFSET_SQL = "SELECT CAST(coalesce(max(event_offset), 0) AS BIGINT) AS latest_offset FROM events_raw"


def stream_health(raw: DataFrame, as_of: dt.datetime, minutes: int = 5) -> DataFrame:
    """One row of ingestion health over the last ``minutes`` (inclusive bound)."""
    recent = ingested_since(raw, as_of, dt.timedelta(minutes=minutes), inclusive=True)
    return (recent.agg(F.count("*").alias("recent_events"),
                       F.max("ingested_at").alias("last_ingestion"),
                       F.count_distinct("event_type").alias("event_types"))
            .withColumn("status", F.when(F.col("recent_events") > 0, "healthy").otherwise("warning")))


STREAM_HEALTH_SQL = """
SELECT count(*) AS recent_events, max(ingested_at) AS last_ingestion,
       count(DISTINCT event_type) AS event_types,
       CASE WHEN count(*) > 0 THEN 'healthy' ELSE 'warning' END AS status
FROM events_raw
WHERE ingested_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 5 MINUTE
"""


def ingest_outages(raw: DataFrame, minutes: int = 5) -> DataFrame:
    """Gaps of over ``minutes`` between consecutive ingestion times, and the events produced meanwhile but stored later.

    Consecutive times are found day by day; a day's first time follows the last one of the
    day before, which a window over one row per day supplies.  Events meet an outage
    through the hours that it covers, an equi-join instead of a search of all outages.
    """
    times = (raw.select("ingested_at").where(F.col("ingested_at").isNotNull()).distinct()
             .withColumn("day", utc_date("ingested_at")))
    before = (times.groupBy("day").agg(F.max("ingested_at").alias("last"))
              .select("day", F.lag("last").over(Window.orderBy("day")).alias("before")))
    in_day = F.lag("ingested_at").over(Window.partitionBy("day").orderBy("ingested_at"))
    gap = F.unix_micros("outage_end") - F.unix_micros("outage_start")
    outages = (times.withColumn("previous", in_day).join(before, "day")
               .select(F.coalesce("previous", "before").alias("outage_start"), F.col("ingested_at").alias("outage_end"))
               .where(gap > minutes * 60_000_000))
    hours = F.sequence(utc_trunc("hour", "outage_start"), utc_trunc("hour", "outage_end"), F.expr("INTERVAL 1 HOUR"))
    late = (raw.where(F.col("ingested_at") > F.col("ts")).select("ts", "ingested_at", utc_trunc("hour", "ts").alias("hour"))
            .join(outages.withColumn("hour", F.explode(hours)), "hour")
            .where((F.col("ts") > F.col("outage_start")) & (F.col("ts") < F.col("outage_end"))
                   & (F.col("ingested_at") >= F.col("outage_end")))
            .groupBy("outage_start").agg(F.count("*").alias("delayed_events")))
    return (outages.join(late, "outage_start", "left")
            .select("outage_start", "outage_end", (gap / 60_000_000).alias("minutes"),
                    F.coalesce("delayed_events", F.lit(0)).cast("bigint").alias("delayed_events"))
            .orderBy("outage_start"))


INGEST_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT ingested_at FROM events_raw WHERE ingested_at IS NOT NULL),
g AS (SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS outage_start, ingested_at AS outage_end FROM t)
SELECT outage_start, outage_end, (epoch_us(outage_end) - epoch_us(outage_start)) / 60000000.0 AS minutes,
       (SELECT count(*) FROM events_raw e
        WHERE e.ts > g.outage_start AND e.ts < g.outage_end AND e.ingested_at >= g.outage_end) AS delayed_events
FROM g WHERE outage_end - outage_start > INTERVAL 5 MINUTE
"""


def log_health(health: DataFrame) -> dict:
    """Collect the one-row health report and log a warning when nothing arrived."""
    row = health.first().asDict()
    if row["status"] != "healthy":
        log.warning("no events ingested in the health window (last ingestion %s)",
                    row["last_ingestion"])
    return row


def ingest_rate(raw: DataFrame, as_of: dt.datetime, hours: int = 1) -> DataFrame:
    """Events ingested per UTC minute over the last ``hours``, newest minute first."""
    recent = ingested_since(raw, as_of, dt.timedelta(hours=hours), inclusive=False)
    return (recent.groupBy(utc_trunc("minute", "ingested_at").alias("minute"))
            .agg(F.count("*").alias("events_per_minute"))
            .orderBy(F.desc("minute")))


INGEST_RATE_SQL = """
SELECT date_trunc('minute', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute,
       count(*) AS events_per_minute
FROM events_raw
WHERE ingested_at > TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY 1
"""


def recent_event_count(raw: DataFrame, as_of: dt.datetime, minutes: int = 5) -> DataFrame:
    """One row: raw rows ingested strictly within the last ``minutes``."""
    return (ingested_since(raw, as_of, dt.timedelta(minutes=minutes), inclusive=False)
            .agg(F.count("*").alias("recent_events")))


RECENT_EVENT_COUNT_SQL = """
SELECT count(*) AS recent_events FROM events_raw
WHERE ingested_at > TIMESTAMPTZ '2026-03-15 00:00:00+00' - INTERVAL 5 MINUTE
"""


def recent_events(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested raw rows (a top-k, planned as TakeOrderedAndProject)."""
    return raw.orderBy(F.desc_nulls_last("ingested_at"), F.desc("event_offset")).limit(n)


RECENT_EVENTS_SQL = """
SELECT * FROM events_raw ORDER BY ingested_at DESC NULLS LAST, event_offset DESC LIMIT 10
"""


def table_counts(raw: DataFrame, orders: DataFrame, payments: DataFrame,
                 audit: DataFrame) -> DataFrame:
    """One row of table sizes and the last ingestion time."""
    r = raw.agg(F.count("*").alias("events_raw_count"), F.max("ingested_at").alias("last_ingested"))
    o = orders.agg(F.count("*").alias("orders_count"))
    p = payments.agg(F.count("*").alias("payments_count"))
    a = audit.agg(F.count("*").alias("audit_count"))
    return (r.crossJoin(o).crossJoin(p).crossJoin(a)
            .select("events_raw_count", "orders_count", "payments_count", "audit_count",
                    "last_ingested"))


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM events_raw) AS events_raw_count,
       (SELECT count(*) FROM dining_orders) AS orders_count,
       (SELECT count(*) FROM payments) AS payments_count,
       (SELECT count(*) FROM audit_log) AS audit_count,
       (SELECT max(ingested_at) FROM events_raw) AS last_ingested
"""


def ingest_lag_daily(raw: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Per UTC ingestion day: events, mean and max lag, late and backfilled events.

    The usual writer is the most frequent ``ingested_by`` of the whole log
    (ties to the smaller name); it is one row from a per-writer aggregate and
    is joined to every row, so a backfill writer stands out by name.
    """
    usual = (raw.groupBy("ingested_by").count()
             .orderBy(F.desc("count"), F.asc_nulls_last("ingested_by")).limit(1)
             .select(F.col("ingested_by").alias("_usual")))
    lag = (F.unix_micros("ingested_at") - F.unix_micros("ts")).cast("double") / 1_000_000
    return (
        raw.where(F.col("ingested_at").isNotNull())
        .crossJoin(F.broadcast(usual))
        .withColumn("_lag", lag)
        .groupBy(utc_trunc("day", "ingested_at").alias("day"))
        .agg(F.count("*").alias("events"),
             F.avg("_lag").alias("avg_lag_seconds"),
             F.max("_lag").alias("max_lag_seconds"),
             F.count_if(F.col("_lag") > late_seconds).alias("late_events"),
             F.count_if(~F.col("ingested_by").eqNullSafe(F.col("_usual"))).alias("backfill_events"))
        .orderBy("day")
    )


INGEST_LAG_DAILY_SQL = """
WITH usual AS (SELECT ingested_by AS u FROM events_raw GROUP BY ingested_by
               ORDER BY count(*) DESC, ingested_by ASC NULLS LAST LIMIT 1),
     l AS (SELECT r.*, CAST(epoch_us(ingested_at) - epoch_us(ts) AS DOUBLE) / 1000000 AS lag, usual.u
           FROM events_raw r, usual WHERE ingested_at IS NOT NULL)
SELECT date_trunc('day', ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       count(*) AS events, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 300) AS late_events,
       count(*) FILTER (WHERE ingested_by IS DISTINCT FROM u) AS backfill_events
FROM l GROUP BY 1
"""


def partition_key_skew(raw: DataFrame) -> DataFrame:
    """Share of raw events per partition key, ranked from the hottest key.

    Per-key aggregates are combined map-side; the ranking window then runs
    over one row per key, which is a small table (one row per location).
    """
    per = raw.groupBy("partition_key").agg(
        F.count("*").alias("events"),
        F.count_distinct("event_type").alias("event_types"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    total = raw.agg(F.count("*").alias("_total"))
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc_nulls_last("partition_key")))
    return (per.crossJoin(F.broadcast(total))
            .select("partition_key", "events",
                    (F.col("events").cast("double") / F.col("_total")).alias("share"),
                    "event_types", "first_ts", "last_ts", rank.alias("rank"))
            .orderBy("rank"))


PARTITION_KEY_SKEW_SQL = """
WITH per AS (SELECT partition_key, count(*) AS events, count(DISTINCT event_type) AS event_types,
                    min(ts) AS first_ts, max(ts) AS last_ts FROM events_raw GROUP BY partition_key)
SELECT partition_key, events, CAST(events AS DOUBLE) / (SELECT count(*) FROM events_raw) AS share,
       event_types, first_ts, last_ts,
       CAST(row_number() OVER (ORDER BY events DESC, partition_key ASC NULLS LAST) AS INTEGER) AS rank
FROM per
"""


def target_table(event_type_col) -> F.Column:
    """The entity table an event type feeds, NULL for types only the raw log keeps."""
    expr = None
    for etype, table in TARGET_TABLE.items():
        cond = event_type_col == F.lit(etype)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def route_events(raw: DataFrame) -> DataFrame:
    """Raw events per type with the entity table each type feeds."""
    return (raw.groupBy("event_type").agg(F.count("*").alias("events"))
            .select("event_type", target_table(F.col("event_type")).alias("target_table"),
                    "events")
            .withColumn("known", F.col("target_table").isNotNull())
            .orderBy("event_type"))


ROUTE_EVENTS_SQL = """
SELECT event_type,
       CASE event_type WHEN 'order_created' THEN 'orders' WHEN 'order_item_added' THEN 'order_items'
            WHEN 'payment_captured' THEN 'payments' WHEN 'feedback_submitted' THEN 'feedback' END
         AS target_table,
       count(*) AS events,
       event_type IN ('order_created', 'order_item_added', 'payment_captured', 'feedback_submitted')
         AS known
FROM events_raw GROUP BY event_type
"""


def log_unknown_types(routes: DataFrame) -> list[str]:
    """Collect the per-type routing table and log every type no handler normalises."""
    unknown = [r["event_type"] for r in routes.where(~F.col("known")).collect()]
    for t in unknown:
        log.info("event type %r reaches only the raw log", t)
    return unknown
