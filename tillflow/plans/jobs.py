"""Ready-to-run jobs: each reads the stored tables below ``root`` and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet`` for events_raw,
sse_capture, dining_orders, order_items, payments, feedback and audit_log.
Time-dependent jobs take ``as_of``; it defaults to the snapshot instant of the
bundled sample tables, and a live deployment passes the current time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import audit, checks, events, monitoring, reports
from tillflow.plans import rebuild
from tillflow.sources import sse
from tillflow.sources.tables import read_table

UTC = dt.timezone.utc
# Snapshot instant of the sample tables; pass ``as_of`` for other data.
SAMPLE_AS_OF = dt.datetime(2026, 3, 15, tzinfo=UTC)
# Instant for reconstructing order state from the change log.
SAMPLE_STATE_AT = dt.datetime(2026, 3, 12, tzinfo=UTC)


def _t(spark, root, name):
    return read_table(spark, root, name)


def paid_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.paid_orders(_t(spark, root, "dining_orders"))


def paid_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.paid_order_items(_t(spark, root, "order_items"), _t(spark, root, "dining_orders"))


def hourly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_sales(_t(spark, root, "dining_orders"))


def daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales(_t(spark, root, "dining_orders"))


def menu_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.menu_performance(_t(spark, root, "order_items"), _t(spark, root, "dining_orders"))


def satisfaction_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.satisfaction_summary(_t(spark, root, "feedback"))


def order_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_metrics(_t(spark, root, "dining_orders"), _t(spark, root, "order_items"))


def daypart_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.daypart_sales(_t(spark, root, "dining_orders"))


def location_daily_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_daily_scorecard(_t(spark, root, "dining_orders"),
                                            _t(spark, root, "feedback"))


def payment_method_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_method_mix(_t(spark, root, "payments"))


def tip_rate_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.tip_rate_by_service(_t(spark, root, "dining_orders"))


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.basket_size_distribution(_t(spark, root, "dining_orders"),
                                            _t(spark, root, "order_items"))


def top_items_per_location_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_items_per_location(_t(spark, root, "order_items"),
                                          _t(spark, root, "dining_orders"), k)


def rolling_7day_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_7day_revenue(_t(spark, root, "dining_orders"))


def customer_feedback_history_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_feedback_history(_t(spark, root, "feedback"),
                                             _t(spark, root, "dining_orders"))


def order_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_lifecycle(_t(spark, root, "dining_orders"), _t(spark, root, "order_items"),
                                   _t(spark, root, "payments"))


def unpaid_order_aging_job(spark: SparkSession, root: str,
                           as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    return reports.unpaid_order_aging(_t(spark, root, "dining_orders"), as_of)


def satisfaction_by_service_type_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.satisfaction_by_service_type(_t(spark, root, "feedback"),
                                                _t(spark, root, "dining_orders"))


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_reconciliation(_t(spark, root, "dining_orders"),
                                          _t(spark, root, "payments"))


def category_daypart_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_daypart_mix(_t(spark, root, "order_items"),
                                        _t(spark, root, "dining_orders"))


def visit_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.visit_summary(_t(spark, root, "dining_orders"))


def order_financial_recompute_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_financial_recompute(_t(spark, root, "dining_orders"),
                                             _t(spark, root, "order_items"))


def approx_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_customers(_t(spark, root, "feedback"),
                                             _t(spark, root, "dining_orders"))


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_order_value_quantiles(_t(spark, root, "dining_orders"))


def approx_distinct_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_visits(_t(spark, root, "dining_orders"))


def orders_without_items_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.orders_without_items(_t(spark, root, "dining_orders"), _t(spark, root, "order_items"))


def orphaned_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphaned_order_items(_t(spark, root, "order_items"), _t(spark, root, "dining_orders"))


def payment_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.payment_mismatches(_t(spark, root, "dining_orders"), _t(spark, root, "payments"))


def negative_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.negative_amounts(_t(spark, root, "dining_orders"))


def validate_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.validate_consistency(_t(spark, root, "dining_orders"),
                                       _t(spark, root, "order_items"), _t(spark, root, "payments"))


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The three-check quality report; failed checks are logged, never raised."""
    report = checks.quality_report(_t(spark, root, "dining_orders"), _t(spark, root, "order_items"),
                                   _t(spark, root, "payments"))
    checks.log_failed_checks(report)
    return report


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_keys(_t(spark, root, "order_items"), _t(spark, root, "payments"),
                                     _t(spark, root, "feedback"), _t(spark, root, "dining_orders"))


def check_constraints_stored_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_constraints_stored(_t(spark, root, "dining_orders"),
                                           _t(spark, root, "order_items"),
                                           _t(spark, root, "payments"), _t(spark, root, "feedback"))


def latest_offset_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.latest_offset(_t(spark, root, "events_raw"))


def stream_health_job(spark: SparkSession, root: str,
                      as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    """Ingestion health; a warning is logged when nothing arrived in the window."""
    health = monitoring.stream_health(_t(spark, root, "events_raw"), as_of)
    monitoring.log_health(health)
    return health


def ingest_rate_job(spark: SparkSession, root: str, as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    return monitoring.ingest_rate(_t(spark, root, "events_raw"), as_of)


def recent_event_count_job(spark: SparkSession, root: str,
                           as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    return monitoring.recent_event_count(_t(spark, root, "events_raw"), as_of)


def recent_events_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return monitoring.recent_events(_t(spark, root, "events_raw"), n)


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.table_counts(_t(spark, root, "events_raw"), _t(spark, root, "dining_orders"),
                                   _t(spark, root, "payments"), _t(spark, root, "audit_log"))


def ingest_lag_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.ingest_lag_daily(_t(spark, root, "events_raw"))


def partition_key_skew_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.partition_key_skew(_t(spark, root, "events_raw"))


def route_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per type and target table; types only the raw log keeps are logged."""
    routes = monitoring.route_events(_t(spark, root, "events_raw"))
    monitoring.log_unknown_types(routes)
    return routes


def audit_trail_by_order_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_trail_by_order(_t(spark, root, "audit_log"))


def order_state_as_of_job(spark: SparkSession, root: str,
                          at: dt.datetime = SAMPLE_STATE_AT) -> DataFrame:
    return audit.order_state_as_of(_t(spark, root, "audit_log"), at)


def audit_change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_change_counts(_t(spark, root, "audit_log"))


def payment_update_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.payment_update_churn(_t(spark, root, "audit_log"))


def audit_state_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_state_mismatches(_t(spark, root, "dining_orders"), _t(spark, root, "audit_log"))


def raw_payload_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return events.raw_payload_violations(_t(spark, root, "events_raw"))


def duplicate_entity_events_job(spark: SparkSession, root: str) -> DataFrame:
    return events.duplicate_entity_events(_t(spark, root, "events_raw"))


def payment_recaptures_job(spark: SparkSession, root: str) -> DataFrame:
    return events.payment_recaptures(_t(spark, root, "events_raw"))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root and read it back."""
    from tillflow.session import new_work_dir
    path = f"{new_work_dir(spark, name)}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.parquet(path)


def rebuild_orders_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the raw log into a new orders table (written, then read back)."""
    return _written(spark, rebuild.rebuild_orders(_t(spark, root, "events_raw")), "dining_orders")


def rebuild_items_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, rebuild.rebuild_items(_t(spark, root, "events_raw")), "order_items")


def rebuild_payments_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, rebuild.rebuild_payments(_t(spark, root, "events_raw")), "payments")


def rebuild_feedback_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, rebuild.rebuild_feedback(_t(spark, root, "events_raw")), "feedback")


def rebuild_audit_from_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, rebuild.rebuild_audit(_t(spark, root, "events_raw")), "audit_log")


def capture_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded envelopes of the landed capture; non-object JSON lines are reported in the log."""
    import logging
    lines = _t(spark, root, "sse_capture")
    bad = sse.capture_violations(lines).count()
    if bad:
        logging.getLogger(__name__).warning("%d capture data lines hold non-object JSON", bad)
    return sse.decode_capture(lines).drop("landed_at")


def capture_file_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sse.capture_file_summary(_t(spark, root, "sse_capture"))


def events_page_job(spark: SparkSession, root: str, since: int = 0, limit: int = 1000) -> DataFrame:
    return sse.events_page(_t(spark, root, "events_raw"), since, limit)


def export_sse_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Frames of the raw log; also written as text files in offset order."""
    from tillflow.session import new_work_dir
    frames = sse.encode_frames(_t(spark, root, "events_raw"))
    sse.write_frames(frames, f"{new_work_dir(spark, 'frames')}/frames")
    return frames


# -- capture ingest ----------------------------------------------------------

def _ingested_store(spark: SparkSession, root: str, name: str, **kwargs):
    """Ingest the whole landed capture of ``root`` into a fresh store folder."""
    from tillflow.plans.ingest import ingest_capture
    from tillflow.session import new_work_dir
    return ingest_capture(spark, root, new_work_dir(spark, name), **kwargs)


def ingest_capture_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").quarantine()


def ingest_capture_raw_log_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").raw_log()


def ingest_capture_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").orders()


def ingest_capture_items_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").table("order_items")


def ingest_capture_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").table("payments")


def ingest_capture_feedback_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").table("feedback")


def ingest_capture_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").audit_added()


def ingest_capture_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return _ingested_store(spark, root, "ingest").metrics()


def check_event_id_unique_job(spark: SparkSession, root: str) -> DataFrame:
    from tillflow.plans.ingest import event_id_conflicts
    return event_id_conflicts(sse.decode_capture(_t(spark, root, "sse_capture")),
                              _t(spark, root, "events_raw"))


def bounded_ingest_run_job(spark: SparkSession, root: str, max_events: int = 5000) -> DataFrame:
    """The raw rows the first scheduled run (at most ``max_events`` events) adds."""
    from tillflow.plans.ingest import bounded_run
    from tillflow.session import new_work_dir
    store, _ = bounded_run(spark, root, new_work_dir(spark, "bounded"), _t(spark, root, "sse_capture"),
                           max_events)
    return store.changes("raw").drop("batch_id")


def scheduled_ingest_cycle_job(spark: SparkSession, root: str,
                               as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    """One scheduled cycle over the landed capture, reported as one row."""
    from tillflow.plans.maintenance import scheduled_cycle
    from tillflow.session import new_work_dir
    work = new_work_dir(spark, "cycle")
    r = scheduled_cycle(spark, root, f"{work}/store", _t(spark, root, "sse_capture"), as_of)
    return spark.createDataFrame(
        [(r.events_processed, r.checks_passed, r.health_status, r.deleted_events)],
        "events_processed bigint, checks_passed int, health_status string, deleted_events bigint")


def catch_up_runs_job(spark: SparkSession, root: str, max_events: int = 1000) -> DataFrame:
    """Work off the segmented capture in consecutive bounded runs; one row per run."""
    from tillflow.plans.ingest import catch_up
    from tillflow.session import new_work_dir
    return catch_up(spark, root, new_work_dir(spark, "catch-up"), _t(spark, root, "sse_segments"), max_events)[1]


def refresh_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily sales report, ingest the landed capture, refresh the report and list what changed."""
    from tillflow.plans.ingest import IngestStore, ingest_lines
    from tillflow.plans.refresh import refresh_daily_sales, stored_daily_sales
    from tillflow.session import new_work_dir
    store = IngestStore(spark, root, new_work_dir(spark, "refresh"))
    stored_daily_sales(store)
    ingest_lines(store, _t(spark, root, "sse_capture"))
    return refresh_daily_sales(store)


def restore_missing_orders_job(spark: SparkSession, root: str, user: str = "tillflow",
                               at: dt.datetime | None = None) -> DataFrame:
    """Restore lost orders into a new copy of the reporting orders and a new change log; one row per missing order."""
    from tillflow.plans.maintenance import append_audit
    from tillflow.plans.restore import RESTORED, find_orders, restore_orders
    from tillflow.session import new_work_dir
    orders = _t(spark, root, "orders_replica")
    found = _written(spark, find_orders(orders, _t(spark, root, "events_raw"), _t(spark, root, "order_items"),
                                        _t(spark, root, "payments"), _t(spark, root, "feedback")), "missing_orders")
    complete, audit_rows = restore_orders(orders, found, at or dt.datetime.now(UTC), user)
    work = new_work_dir(spark, "restore")
    complete.write.parquet(f"{work}/orders_replica.parquet")
    append_audit(_t(spark, root, "audit_log"), audit_rows).write.parquet(f"{work}/audit_log.parquet")
    return found.select("order_id", "status", *RESTORED, "lines", "payments", "feedbacks")


def ingest_outages_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.ingest_outages(_t(spark, root, "events_raw"))


def menu_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.menu_pairs(_t(spark, root, "order_items"), _t(spark, root, "dining_orders"))


def raw_log_maintenance_job(spark: SparkSession, root: str, as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    """Retention, ingest, reset and replay of the raw log in sequence; one row per step."""
    from tillflow.plans.ingest import IngestStore
    from tillflow.plans.maintenance import maintain_raw_log
    from tillflow.session import new_work_dir
    store = IngestStore(spark, root, new_work_dir(spark, "raw-log"))
    return maintain_raw_log(store, _t(spark, root, "sse_capture"), as_of)


def raw_retention_job(spark: SparkSession, root: str, as_of: dt.datetime = SAMPLE_AS_OF,
                      days: int = 7) -> DataFrame:
    """Drop raw events older than ``days`` from a store over the tables; one row of counts."""
    from tillflow.plans.ingest import IngestStore
    from tillflow.plans.maintenance import raw_retention
    from tillflow.session import new_work_dir
    return raw_retention(IngestStore(spark, root, new_work_dir(spark, "retention")), as_of, days)


def raw_reset_job(spark: SparkSession, root: str) -> DataFrame:
    """Empty the raw log of a store over the tables; one row describing what is left."""
    from tillflow.plans.ingest import IngestStore
    from tillflow.plans.maintenance import raw_reset
    from tillflow.session import new_work_dir
    return raw_reset(IngestStore(spark, root, new_work_dir(spark, "reset")))


def delete_orders_job(spark: SparkSession, root: str, location_code: str = "LOC-ON-012",
                      user: str = "tillflow", at: dt.datetime | None = None) -> DataFrame:
    """Delete one location's orders; writes the new tables and returns the DELETE rows."""
    from pyspark.sql import functions as F
    from tillflow.plans.maintenance import append_audit, delete_orders
    from tillflow.session import new_work_dir
    orders = _t(spark, root, "dining_orders")
    result = delete_orders(orders, _t(spark, root, "order_items"), _t(spark, root, "payments"),
                           _t(spark, root, "feedback"),
                           orders.where(F.col("location_code") == location_code).select("order_id"),
                           at or dt.datetime.now(UTC), user)
    work = new_work_dir(spark, "delete")
    deletes = result.audit_rows
    deletes.write.parquet(f"{work}/audit_deletes")
    stored = spark.read.parquet(f"{work}/audit_deletes")
    for name, df in (("dining_orders", result.orders), ("order_items", result.items),
                     ("payments", result.payments), ("feedback", result.feedback)):
        df.write.parquet(f"{work}/{name}.parquet")
    append_audit(_t(spark, root, "audit_log"), stored).write.parquet(f"{work}/audit_log.parquet")
    return stored.orderBy("_step", "record_id").drop("_step")


def custom_event_handlers_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest with a handler for ``loyalty_points_earned``; returns the handler's table."""
    from pyspark.sql import functions as F
    from tillflow.session import new_work_dir

    def loyalty(events: DataFrame) -> dict[str, DataFrame]:
        return {"loyalty_points": events.select(
            "offset", "event_id", "partition_key",
            F.lower(F.get_json_object("payload", "$.order_id")).alias("order_id"),
            F.lower(F.get_json_object("payload", "$.customer_id")).alias("customer_id"),
            F.get_json_object("payload", "$.points").try_cast("int").alias("points"))}
    store = _ingested_store(spark, root, "custom", handlers={"loyalty_points_earned": loyalty})
    return store.custom_table("loyalty_points")


def register_sql_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL surface, then answer the consistency check through it."""
    from tillflow.plans.sql_views import register_sql
    from tillflow.sources.tables import read_tables
    register_sql(spark, read_tables(spark, root, ["events_raw", "dining_orders", "order_items",
                                                 "payments", "feedback"]))
    return spark.sql("""
        SELECT d.day, d.location_code, d.order_count, d.total_revenue, get_latest_offset() AS latest_offset
        FROM daily_sales d""")


def ingest_capture_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Non-object JSON data lines the capture ingest reports (decoded nowhere)."""
    return _ingested_store(spark, root, "ingest").changes("violations").drop("batch_id")


def item_price_check_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_price_check(_t(spark, root, "order_items"), _t(spark, root, "dining_orders"))


def feedback_latency_job(spark: SparkSession, root: str, as_of: dt.datetime = SAMPLE_AS_OF) -> DataFrame:
    return reports.feedback_latency(_t(spark, root, "feedback"), _t(spark, root, "dining_orders"), as_of)


def compact_ingest_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the segmented capture file by file, then merge what the batches wrote."""
    from tillflow.plans.compaction import compact_tables
    from tillflow.plans.ingest import IngestStore, ingest_files
    from tillflow.session import new_work_dir
    store = IngestStore(spark, root, new_work_dir(spark, "compaction"))
    ingest_files(store, _t(spark, root, "sse_segments"))
    return compact_tables(store)


def location_weekday_hour_load_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.location_weekday_hour_load(_t(spark, root, "dining_orders"))


def raw_replay_vs_stored_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored orders and their reporting copy with a replay of the raw log."""
    copies = {name: _t(spark, root, name) for name in ("dining_orders", "orders_replica")}
    return rebuild.replay_differences(rebuild.rebuild_orders(_t(spark, root, "events_raw")), copies)
