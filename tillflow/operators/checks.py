"""Data-quality and consistency checks over the stored tables.

Checks are anti and semi joins on ``order_id`` plus one-row aggregates.  A
failed check is reported as a row, never raised, so a scheduled job can log
it and carry on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.values import LOWER_UUID_PATTERN
from tillflow.schemas import SERVICE_TYPES

log = logging.getLogger(__name__)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no order line at all, paid or not."""
    return (orders.join(items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "location_code", "service_type", "order_ts", "total"))


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, location_code, service_type, order_ts, total FROM dining_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def orphaned_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order is missing from the orders table."""
    return (items.join(orders.select("order_id"), "order_id", "left_anti")
            .select("order_item_id", "order_id", "category", "item_name", "extended_price"))


ORPHANED_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, category, item_name, extended_price FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM dining_orders o WHERE o.order_id = i.order_id)
"""


def payment_mismatches(orders: DataFrame, payments: DataFrame,
                       tolerance: str = "0.01") -> DataFrame:
    """Order and payment pairs whose amount differs from the total by more than a cent."""
    tol = F.lit(tolerance).cast("decimal(10,2)")
    return (
        orders.select("order_id", "total").where(F.col("total").isNotNull())
        .join(payments.select("order_id", "payment_id", "amount"), "order_id")
        .withColumn("difference", (F.col("total") - F.col("amount")).cast("decimal(11,2)"))
        .where(F.abs("difference") > tol)
        .select("order_id", "payment_id", "total", "amount", "difference")
    )


PAYMENT_MISMATCHES_SQL = """
SELECT o.order_id, p.payment_id, o.total, p.amount, o.total - p.amount AS difference
FROM dining_orders o JOIN payments p ON p.order_id = o.order_id
WHERE abs(o.total - p.amount) > 0.01
"""


def negative_amounts(orders: DataFrame) -> DataFrame:
    """One row: orders with a negative total, subtotal or tax (tips are not checked)."""
    neg = (F.col("total") < 0) | (F.col("subtotal") < 0) | (F.col("tax") < 0)
    return orders.agg(F.count_if(F.coalesce(neg, F.lit(False))).alias("negative_orders"))


NEGATIVE_AMOUNTS_SQL = """
SELECT count(*) FILTER (WHERE total < 0 OR subtotal < 0 OR tax < 0) AS negative_orders
FROM dining_orders
"""


def _status_row(name: str, count_df: DataFrame, message: str) -> DataFrame:
    n = F.col("n")
    return count_df.select(
        F.lit(name).alias("check_name"),
        F.when(n > 0, "WARNING").otherwise("OK").alias("status"),
        F.format_string(message, n).alias("details"))


def validate_consistency(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Two check rows: orders without items and payment amount mismatches."""
    a = orders_without_items(orders, items).agg(F.count("*").alias("n"))
    b = payment_mismatches(orders, payments).agg(F.count("*").alias("n"))
    return _status_row("orders_without_items", a, "Found %d orders without items").unionByName(
        _status_row("payment_amount_mismatches", b,
                    "Found %d orders where payment amount != order total"))


VALIDATE_CONSISTENCY_SQL = """
WITH a AS (SELECT count(*) AS n FROM dining_orders o
           WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)),
     b AS (SELECT count(*) AS n FROM dining_orders o JOIN payments p ON p.order_id = o.order_id
           WHERE abs(o.total - p.amount) > 0.01)
SELECT 'orders_without_items' AS check_name, CASE WHEN n > 0 THEN 'WARNING' ELSE 'OK' END AS status,
       'Found ' || CAST(n AS VARCHAR) || ' orders without items' AS details FROM a
UNION ALL
SELECT 'payment_amount_mismatches', CASE WHEN n > 0 THEN 'WARNING' ELSE 'OK' END,
       'Found ' || CAST(n AS VARCHAR) || ' orders where payment amount != order total' FROM b
"""


def quality_report(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Three counts that should be zero, each with ``expected`` and ``passed``."""
    def row(name, count_df):
        return count_df.select(F.lit(name).alias("name"), F.col("n").cast("bigint").alias("count"),
                               F.lit(0).cast("bigint").alias("expected"),
                               (F.col("n") == 0).alias("passed"))
    return (
        row("orphaned_order_items", orphaned_order_items(items, orders).agg(F.count("*").alias("n")))
        .unionByName(row("payment_amount_mismatches",
                         payment_mismatches(orders, payments).agg(F.count("*").alias("n"))))
        .unionByName(row("negative_amounts",
                         negative_amounts(orders).select(F.col("negative_orders").alias("n"))))
    )


QUALITY_REPORT_SQL = """
WITH a AS (SELECT count(*) AS n FROM order_items i
           WHERE NOT EXISTS (SELECT 1 FROM dining_orders o WHERE o.order_id = i.order_id)),
     b AS (SELECT count(*) AS n FROM dining_orders o JOIN payments p ON p.order_id = o.order_id
           WHERE abs(o.total - p.amount) > 0.01),
     c AS (SELECT count(*) FILTER (WHERE total < 0 OR subtotal < 0 OR tax < 0) AS n FROM dining_orders)
SELECT 'orphaned_order_items' AS name, n AS count, CAST(0 AS BIGINT) AS expected, n = 0 AS passed FROM a
UNION ALL SELECT 'payment_amount_mismatches', n, 0, n = 0 FROM b
UNION ALL SELECT 'negative_amounts', n, 0, n = 0 FROM c
"""


def log_failed_checks(report: DataFrame) -> list[dict]:
    """Collect the (three-row) quality report and log every failed check.

    Returns the rows as dictionaries.  Failures are logged, never raised.
    """
    rows = [r.asDict() for r in report.collect()]
    for r in rows:
        if not r["passed"]:
            log.warning("quality check %s failed: count %s, expected %s",
                        r["name"], r["count"], r["expected"])
    return rows


def check_foreign_keys(items: DataFrame, payments: DataFrame, feedback: DataFrame,
                       orders: DataFrame) -> DataFrame:
    """Child rows whose order is missing; feedback without an order is allowed."""
    ids = orders.select("order_id")

    def missing(df, table, key):
        return (df.where(F.col("order_id").isNotNull()) if table == "feedback" else df) \
            .join(ids, "order_id", "left_anti") \
            .select(F.lit(table).alias("child_table"), F.col(key).alias("child_id"), "order_id")
    return (missing(items, "order_items", "order_item_id")
            .unionByName(missing(payments, "payments", "payment_id"))
            .unionByName(missing(feedback, "feedback", "feedback_id")))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'order_items' AS child_table, order_item_id AS child_id, order_id FROM order_items c
WHERE NOT EXISTS (SELECT 1 FROM dining_orders o WHERE o.order_id = c.order_id)
UNION ALL
SELECT 'payments', payment_id, order_id FROM payments c
WHERE NOT EXISTS (SELECT 1 FROM dining_orders o WHERE o.order_id = c.order_id)
UNION ALL
SELECT 'feedback', feedback_id, order_id FROM feedback c
WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dining_orders o WHERE o.order_id = c.order_id)
"""


def _rule(cond, name):
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def _bad_id(col):
    return F.col(col).isNotNull() & ~F.col(col).rlike(LOWER_UUID_PATTERN)


def _not_null(cols):
    return [_rule(F.col(c).isNull(), f"{c}_null") for c in cols]


def _breaks(df, table, key, rules):
    reasons = F.array_compact(F.array(*rules))
    return (df.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"),
                      reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def check_constraints_stored(orders: DataFrame, items: DataFrame, payments: DataFrame,
                             feedback: DataFrame) -> DataFrame:
    """Stored entity rows that break declared types, NOT NULL or CHECK rules.

    ``reasons`` names each broken rule once, e.g. ``order_id_not_uuid`` or
    ``qty_not_positive``.  A NULL passes a range check.
    """
    o = _breaks(orders, "dining_orders", "order_id",
                [_rule(_bad_id(c), f"{c}_not_uuid") for c in ("order_id", "visit_id")]
                + _not_null(["order_id", "service_type", "order_ts", "location_code"])
                + [_rule(~F.col("service_type").isin(*SERVICE_TYPES), "service_type_invalid")])
    i = _breaks(items, "order_items", "order_item_id",
                [_rule(_bad_id(c), f"{c}_not_uuid") for c in ("order_item_id", "order_id", "menu_item_id")]
                + _not_null(["order_item_id", "order_id", "category", "item_name", "unit_price",
                             "qty", "extended_price"])
                + [_rule(F.col("unit_price") <= 0, "unit_price_not_positive"),
                   _rule(F.col("qty") <= 0, "qty_not_positive"),
                   _rule(F.col("extended_price") < 0, "extended_price_negative")])
    p = _breaks(payments, "payments", "payment_id",
                [_rule(_bad_id(c), f"{c}_not_uuid") for c in ("payment_id", "order_id")]
                + _not_null(["payment_id", "order_id", "method", "amount"])
                + [_rule(F.col("amount") <= 0, "amount_not_positive")])
    f = _breaks(feedback, "feedback", "feedback_id",
                [_rule(_bad_id(c), f"{c}_not_uuid") for c in ("feedback_id", "order_id", "customer_id")]
                + _not_null(["feedback_id", "created_ts"])
                + [_rule(~F.col("rating").between(1, 5), "rating_out_of_range"),
                   _rule(~F.col("nps").between(0, 10), "nps_out_of_range")])
    return o.unionByName(i).unionByName(p).unionByName(f)
