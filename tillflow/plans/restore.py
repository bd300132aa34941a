"""Restore orders that the orders table has lost from the raw event log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.images import ORDER_IMAGE_FIELDS, row_image
from tillflow.plans.rebuild import rebuild_orders
from tillflow.schemas import ORDERS, ORDERS_TABLE

RESTORED = ["visit_id", "service_type", "order_ts", "location_code", "subtotal", "tax", "tip", "total"]


def missing_orders(orders: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Order ids that a child row names and ``orders`` lacks, with the number of rows in each of ``children``.

    Each child table is counted per order before the tables meet, so an order with very many rows is no hot key.
    """
    counts = [df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("n"))
              .select("order_id", *((F.col("n") if name == own else F.lit(0)).cast("bigint").alias(name) for name in children))
              for own, df in children.items()]
    named = reduce(DataFrame.unionByName, counts).groupBy("order_id").agg(*(F.sum(n).alias(n) for n in children))
    return named.join(orders.select("order_id"), "order_id", "left_anti")


def find_orders(orders: DataFrame, raw: DataFrame, items: DataFrame, payments: DataFrame, feedback: DataFrame) -> DataFrame:
    """The orders that lines, payments or feedback name but ``orders`` lacks, as a replay of the raw log has them.

    ``status`` is ``restored``, or ``lost`` with NULL columns when the log no longer has the order's
    creation.  Orders without any child row are left out, so deleted orders stay deleted.
    """
    missing = missing_orders(orders, {"lines": items, "payments": payments, "feedbacks": feedback})
    found = missing.join(rebuild_orders(raw).withColumn("_found", F.lit(True)), "order_id", "left")
    return found.withColumn("status", F.when(F.col("_found"), "restored").otherwise("lost")).drop("_found")


def restore_orders(orders: DataFrame, found: DataFrame, at: dt.datetime, user: str) -> tuple[DataFrame, DataFrame]:
    """``orders`` with the restored ones of :func:`find_orders` added, and a change-log INSERT row for each of them.

    Run again on the result, both steps find nothing more to restore.
    """
    back = found.where("status = 'restored'").select(*ORDERS.names)
    none = F.lit(None).cast("string")
    audit = back.select(F.lit(at).cast("timestamp").alias("timestamp"), F.lit(user).alias("user_name"),
                        F.lit("INSERT").alias("operation"), F.lit(ORDERS_TABLE).alias("table_name"),
                        F.col("order_id").alias("record_id"), none.alias("old_values"),
                        row_image(ORDER_IMAGE_FIELDS).alias("new_values"), none.alias("details"), F.lit(0).alias("_step"))
    return orders.unionByName(back), audit
