"""Plan checks: built-in expressions only, pushed filters, pruned scans, no cartesian products."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillflow.operators import checks, monitoring, reports
from tillflow.plans import rebuild
from tillflow.sources.sse import decode_capture
from tillflow.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plans(spark, root):
    def t(name):
        return read_table(spark, root, name)
    return {
        "daily_sales": reports.daily_sales(t("dining_orders")),
        "menu_performance": reports.menu_performance(t("order_items"), t("dining_orders")),
        "quality_report": checks.quality_report(t("dining_orders"), t("order_items"), t("payments")),
        "ingest_rate": monitoring.ingest_rate(t("events_raw"), AS_OF),
        "rebuild_orders": rebuild.rebuild_orders(t("events_raw")),
        "capture_decode": decode_capture(t("sse_capture")),
    }


def test_no_python_udfs(spark, root):
    for name, df in plans(spark, root).items():
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_no_cartesian_product(spark, root):
    for name, df in plans(spark, root).items():
        assert "CartesianProduct" not in plan(df), name


def test_window_filter_pushed_to_scan(spark, root):
    p = plan(monitoring.ingest_rate(read_table(spark, root, "events_raw"), AS_OF))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at" in p


def test_scan_reads_only_needed_columns(spark, root):
    p = plan(reports.daily_sales(read_table(spark, root, "dining_orders")))
    scan = [line for line in p.split("\n") if "ReadSchema" in line][0]
    assert "visit_id" not in scan and "created_at" not in scan


def test_payload_parsed_once(spark, root):
    from tillflow.operators.events import raw_payload_violations
    df = raw_payload_violations(read_table(spark, root, "events_raw"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    valid = rebuild.valid_events(read_table(spark, root, "events_raw"))
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
