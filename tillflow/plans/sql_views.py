"""Expose the tables and reports to SQL analysts.

Registers the stored tables and the reports as temporary views, the latest
offset as a scalar SQL function, and one order's metrics and the failed
consistency checks as SQL table functions.  The reports are the same
DataFrame plans as the Python API, so SQL users get the same optimised plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import checks, reports

REPORT_VIEWS = ["hourly_sales", "daily_sales", "menu_performance", "satisfaction_summary", "order_metrics",
                "consistency_checks"]


def register_sql(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register views and SQL functions over ``tables`` (keyed by stored table name).

    Returns the names registered.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    orders, items, feedback = tables["dining_orders"], tables["order_items"], tables["feedback"]
    reports.hourly_sales(orders).createOrReplaceTempView("hourly_sales")
    reports.daily_sales(orders).createOrReplaceTempView("daily_sales")
    reports.menu_performance(items, orders).createOrReplaceTempView("menu_performance")
    reports.satisfaction_summary(feedback).createOrReplaceTempView("satisfaction_summary")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION get_latest_offset()
        RETURNS BIGINT
        RETURN (SELECT coalesce(max(event_offset), 0) FROM events_raw)""")
    reports.order_metrics(orders, items).createOrReplaceTempView("order_metrics")
    checks.validate_consistency(orders, items, tables["payments"]).createOrReplaceTempView("consistency_checks")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION metrics_of_order(wanted STRING)
        RETURNS TABLE (order_id STRING, item_count INT, total_items INT, calculated_subtotal DECIMAL(20,2))
        RETURN SELECT order_id, item_count, total_items, calculated_subtotal
               FROM order_metrics WHERE order_id = wanted""")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION failed_consistency_checks()
        RETURNS TABLE (check_name STRING, status STRING, details STRING)
        RETURN SELECT check_name, status, details FROM consistency_checks WHERE status <> 'OK'""")
    return list(tables) + REPORT_VIEWS + ["get_latest_offset", "metrics_of_order", "failed_consistency_checks"]
