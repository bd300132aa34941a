"""Reports over the change log of orders and payments.

"The newest row per record" is ``max_by`` over ``id`` inside an aggregate, so
it is combined map-side like any other aggregate: an order with very many
changes never lands in one sorted window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.values import parse_money, parse_timestamp
from tillflow.functions.time import utc_trunc
from tillflow.schemas import ORDERS_TABLE

MONEY_FIELDS = ["subtotal", "tax", "tip", "total"]


def image_field(image_col: str, field: str) -> F.Column:
    """A field of a JSON row image as text (NULL when missing or JSON null)."""
    return F.get_json_object(F.col(image_col), f"$.{field}")


def audit_trail_by_order(audit: DataFrame) -> DataFrame:
    """Per record id: inserts, updates, deletes, first and last change, last operation."""
    last = F.max_by(F.struct("operation", "table_name"), "id")
    return (
        audit.where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(F.count_if(F.col("operation") == "INSERT").alias("inserts"),
             F.count_if(F.col("operation") == "UPDATE").alias("updates"),
             F.count_if(F.col("operation") == "DELETE").alias("deletes"),
             F.min("timestamp").alias("first_change"),
             F.max("timestamp").alias("last_change"),
             last.alias("_last"))
        .select("record_id", "inserts", "updates", "deletes", "first_change", "last_change",
                F.col("_last.operation").alias("last_operation"),
                F.col("_last.table_name").alias("last_table"))
    )


AUDIT_TRAIL_BY_ORDER_SQL = """
SELECT record_id,
       count(*) FILTER (WHERE operation = 'INSERT') AS inserts,
       count(*) FILTER (WHERE operation = 'UPDATE') AS updates,
       count(*) FILTER (WHERE operation = 'DELETE') AS deletes,
       min(timestamp) AS first_change, max(timestamp) AS last_change,
       arg_max({'op': operation, 'tn': table_name}, id).op AS last_operation,
       arg_max({'op': operation, 'tn': table_name}, id).tn AS last_table
FROM audit_log WHERE record_id IS NOT NULL GROUP BY record_id
"""


def _latest_order_image(audit: DataFrame) -> DataFrame:
    """Per record id the newest ``analytics.orders`` row (operation and image)."""
    newest = F.max_by(F.struct("id", "operation", "new_values", "timestamp"), "id")
    return (audit.where(F.col("table_name") == ORDERS_TABLE)
            .groupBy("record_id").agg(newest.alias("_n"))
            .select("record_id", F.col("_n.operation").alias("operation"),
                    F.col("_n.new_values").alias("new_values"),
                    F.col("_n.timestamp").alias("changed_at")))


def order_state_as_of(audit: DataFrame, at: dt.datetime) -> DataFrame:
    """Each order's attributes and money as they stood at ``at``, from the change log."""
    latest = _latest_order_image(audit.where(F.col("timestamp") <= F.lit(at)))
    return (
        latest.where(F.col("operation") != "DELETE")
        .select(F.col("record_id").alias("order_id"),
                image_field("new_values", "service_type").alias("service_type"),
                image_field("new_values", "location_code").alias("location_code"),
                parse_timestamp(image_field("new_values", "order_ts")).alias("order_ts"),
                *[parse_money(image_field("new_values", m)).alias(m) for m in MONEY_FIELDS],
                "changed_at")
    )


ORDER_STATE_AS_OF_SQL = """
WITH m AS (
  SELECT record_id, arg_max({'op': operation, 'nv': new_values, 'ts': timestamp}, id) AS r
  FROM audit_log
  WHERE table_name = 'analytics.orders' AND timestamp <= TIMESTAMPTZ '2026-03-12 00:00:00+00'
  GROUP BY record_id),
n AS (SELECT record_id, r.op AS op, r.nv AS nv, r.ts AS changed_at FROM m)
SELECT record_id AS order_id,
       json_extract_string(nv, '$.service_type') AS service_type,
       json_extract_string(nv, '$.location_code') AS location_code,
       CAST(json_extract_string(nv, '$.order_ts') AS TIMESTAMPTZ) AS order_ts,
       CAST(json_extract_string(nv, '$.subtotal') AS DECIMAL(10,2)) AS subtotal,
       CAST(json_extract_string(nv, '$.tax') AS DECIMAL(10,2)) AS tax,
       CAST(json_extract_string(nv, '$.tip') AS DECIMAL(10,2)) AS tip,
       CAST(json_extract_string(nv, '$.total') AS DECIMAL(10,2)) AS total,
       changed_at
FROM n WHERE op <> 'DELETE'
"""


def audit_change_counts(audit: DataFrame) -> DataFrame:
    """Daily changes by table, operation and writer, with distinct records touched."""
    return (audit.groupBy(utc_trunc("day", "timestamp").alias("day"), "table_name", "operation",
                          "user_name")
            .agg(F.count("*").alias("changes"),
                 F.count_distinct("record_id").alias("distinct_records"))
            .orderBy("day", "table_name", "operation", "user_name"))


AUDIT_CHANGE_COUNTS_SQL = """
SELECT date_trunc('day', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       table_name, operation, user_name, count(*) AS changes,
       count(DISTINCT record_id) AS distinct_records
FROM audit_log GROUP BY 1, 2, 3, 4
"""


def payment_update_churn(audit: DataFrame) -> DataFrame:
    """Orders whose money was rewritten more than once, first and last total written."""
    ups = audit.where((F.col("operation") == "UPDATE") & (F.col("table_name") == ORDERS_TABLE))
    row = F.struct("timestamp", "new_values")
    per = (ups.groupBy("record_id")
           .agg(F.count("*").alias("updates"), F.min_by(row, "id").alias("_f"),
                F.max_by(row, "id").alias("_l"))
           .where(F.col("updates") >= 2))
    first_total = parse_money(F.get_json_object("_f.new_values", "$.total"))
    last_total = parse_money(F.get_json_object("_l.new_values", "$.total"))
    return per.select(
        "record_id", "updates",
        F.col("_f.timestamp").alias("first_update"), F.col("_l.timestamp").alias("last_update"),
        first_total.alias("first_total"), last_total.alias("last_total"),
        (~first_total.eqNullSafe(last_total)).alias("total_changed"))


PAYMENT_UPDATE_CHURN_SQL = """
WITH u AS (
  SELECT record_id, count(*) AS updates,
         arg_min({'ts': timestamp}, id).ts AS first_update,
         arg_max({'ts': timestamp}, id).ts AS last_update,
         CAST(json_extract_string(arg_min({'nv': new_values}, id).nv, '$.total') AS DECIMAL(10,2))
           AS first_total,
         CAST(json_extract_string(arg_max({'nv': new_values}, id).nv, '$.total') AS DECIMAL(10,2))
           AS last_total
  FROM audit_log WHERE operation = 'UPDATE' AND table_name = 'analytics.orders'
  GROUP BY record_id HAVING count(*) >= 2)
SELECT *, first_total IS DISTINCT FROM last_total AS total_changed FROM u
"""


def audit_state_mismatches(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Stored orders whose money differs from their newest change-log image, or have none."""
    latest = _latest_order_image(audit).withColumnRenamed("record_id", "order_id")
    joined = orders.select("order_id", *MONEY_FIELDS).join(latest, "order_id", "left")
    differs = None
    for m in MONEY_FIELDS:
        d = ~F.col(m).eqNullSafe(parse_money(image_field("new_values", m)))
        differs = d if differs is None else differs | d
    reason = (F.when(F.col("operation").isNull(), "no_audit")
              .when(F.col("operation") == "DELETE", "deleted")
              .when(differs, "money_differs"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "reason", F.col("total").alias("stored_total"),
                    parse_money(image_field("new_values", "total")).alias("audited_total")))


AUDIT_STATE_MISMATCHES_SQL = """
WITH m AS (
  SELECT record_id, arg_max({'op': operation, 'nv': new_values}, id) AS r
  FROM audit_log WHERE table_name = 'analytics.orders' GROUP BY record_id),
n AS (SELECT record_id, r.op AS op, r.nv AS nv FROM m),
j AS (
  SELECT o.order_id, o.subtotal, o.tax, o.tip, o.total, n.op, n.nv,
         CAST(json_extract_string(n.nv, '$.total') AS DECIMAL(10,2)) AS audited_total
  FROM dining_orders o LEFT JOIN n ON n.record_id = o.order_id)
SELECT order_id,
       CASE WHEN op IS NULL THEN 'no_audit' WHEN op = 'DELETE' THEN 'deleted' ELSE 'money_differs' END
         AS reason,
       total AS stored_total, audited_total
FROM j
WHERE op IS NULL OR op = 'DELETE'
   OR subtotal IS DISTINCT FROM CAST(json_extract_string(nv, '$.subtotal') AS DECIMAL(10,2))
   OR tax IS DISTINCT FROM CAST(json_extract_string(nv, '$.tax') AS DECIMAL(10,2))
   OR tip IS DISTINCT FROM CAST(json_extract_string(nv, '$.tip') AS DECIMAL(10,2))
   OR total IS DISTINCT FROM audited_total
"""
