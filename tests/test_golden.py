"""The golden log through the replay and the reports, against hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillflow.operators import checks, monitoring, reports
from tillflow.plans import rebuild
from tests.golden import golden_envelopes, raw_frame, t, uid


@pytest.fixture(scope="module")
def tables(spark):
    raw = raw_frame(spark, golden_envelopes())
    return {
        "raw": raw,
        "orders": rebuild.rebuild_orders(raw).cache(),
        "items": rebuild.rebuild_items(raw).cache(),
        "payments": rebuild.rebuild_payments(raw).cache(),
        "feedback": rebuild.rebuild_feedback(raw).cache(),
        "audit": rebuild.rebuild_audit(raw).cache(),
    }


def naive(ts):
    return ts.replace(tzinfo=None)


def test_row_counts(tables):
    assert tables["raw"].count() == 14
    assert tables["orders"].count() == 4
    assert tables["items"].count() == 4
    assert tables["payments"].count() == 2
    assert tables["feedback"].count() == 3
    ops = {(r["operation"], r["table_name"]): r["count"]
           for r in tables["audit"].groupBy("operation", "table_name").count().collect()}
    assert ops == {("INSERT", "analytics.orders"): 4, ("UPDATE", "analytics.orders"): 2,
                   ("INSERT", "analytics.payments"): 2}


def test_hourly_sales(tables):
    rows = [tuple(r) for r in reports.hourly_sales(tables["orders"]).collect()]
    hour = naive(t(10, 1, 12))
    assert sorted(rows) == [
        (hour, "LOC-ON-001", "dine_in", 1, D("33.50"), D("4.36"), D("6.00"), D("43.86"), 43.86),
        (hour, "LOC-ON-001", "takeout", 1, D("17.00"), D("2.21"), D("0.00"), D("19.21"), 19.21)]


def test_daily_sales(tables):
    rows = [tuple(r) for r in reports.daily_sales(tables["orders"]).collect()]
    assert rows == [(naive(t(10, 1, 0)), "LOC-ON-001", 2, D("63.07"), 31.535, D("6.00"), 3.0)]


def test_menu_performance(tables):
    rows = [tuple(r) for r in reports.menu_performance(tables["items"], tables["orders"]).collect()]
    assert rows == [("burger", "Burger 7", 2, 3, D("47.00"), 16.0, 23.5),
                    ("coffee", "Coffee 3", 1, 1, D("3.50"), 3.5, 3.5)]


def test_satisfaction_summary(tables):
    rows = [tuple(r) for r in reports.satisfaction_summary(tables["feedback"]).collect()]
    assert rows == [(naive(t(10, 2, 0)), 2, 3.5, 8.0, 50.0, 50.0, 50.0)]


def test_order_metrics(tables):
    m = {r["order_id"]: tuple(r)[1:] for r in
         reports.order_metrics(tables["orders"], tables["items"]).collect()}
    assert m[uid("O1")] == (2, 3, D("33.50"))
    assert m[uid("O4")] == (0, None, None)


def test_consistency_and_quality(tables):
    v = {r["check_name"]: (r["status"], r["details"]) for r in
         checks.validate_consistency(tables["orders"], tables["items"], tables["payments"]).collect()}
    assert v["orders_without_items"] == ("WARNING", "Found 1 orders without items")
    assert v["payment_amount_mismatches"] == (
        "OK", "Found 0 orders where payment amount != order total")
    q = checks.quality_report(tables["orders"], tables["items"], tables["payments"]).collect()
    assert [(r["name"], r["count"], r["passed"]) for r in q] == [
        ("orphaned_order_items", 0, True), ("payment_amount_mismatches", 0, True),
        ("negative_amounts", 0, True)]


def test_latest_offset(tables, spark):
    assert monitoring.latest_offset(tables["raw"]).first()[0] == 14
    empty = tables["raw"].limit(0)
    assert monitoring.latest_offset(empty).first()[0] == 0


def test_health_bounds(spark, tables):
    as_of = dt.datetime(2025, 10, 2, 0, 4, tzinfo=dt.timezone.utc)
    raw = tables["raw"]  # every row ingested at 10-01 23:59, exactly five minutes before
    assert monitoring.stream_health(raw, as_of).first()["recent_events"] == 14
    assert monitoring.recent_event_count(raw, as_of).first()["recent_events"] == 0
    empty = monitoring.stream_health(raw.limit(0), as_of).first()
    assert tuple(empty) == (0, None, 0, "warning")


def test_audit_images(tables):
    from pyspark.sql import functions as F
    upd = (tables["audit"].where(F.col("operation") == "UPDATE")
           .select("record_id", F.get_json_object("new_values", "$.total").alias("total"),
                   "old_values", "details").collect())
    assert sorted((r["record_id"], r["total"]) for r in upd) == sorted(
        [(uid("O1"), "43.86"), (uid("O2"), "19.21")])
    assert all(r["old_values"] is None and r["details"] is None for r in upd)
    pay = tables["audit"].where(F.col("table_name") == "analytics.payments").collect()
    assert {r["record_id"] for r in pay} == {uid("O1"), uid("O2")}
