"""Retention bounds, reset, order deletion and the SQL surface on the golden log."""

from __future__ import annotations

import datetime as dt

import pytest
from tillflow.plans import rebuild
from tillflow.plans.ingest import IngestStore
from tillflow.plans.sql_views import register_sql
from tillflow.session import new_work_dir
from tillflow.sources.tables import read_table
from tests.golden import golden_envelopes, raw_frame, uid

UTC = dt.timezone.utc


STORED = {"events_raw": "raw", "dining_orders": "orders", "order_items": "items", "payments": "payments",
          "feedback": "feedback", "audit_log": "audit"}


@pytest.fixture(scope="module")
def golden(spark):
    """The golden log and the tables replayed from it, each written once."""
    raw, root = raw_frame(spark, golden_envelopes()), new_work_dir(spark, "golden")
    made = {"raw": raw, "orders": rebuild.rebuild_orders(raw), "items": rebuild.rebuild_items(raw),
            "payments": rebuild.rebuild_payments(raw), "feedback": rebuild.rebuild_feedback(raw),
            "audit": rebuild.rebuild_audit(raw)}
    for name, key in STORED.items():
        made[key].write.parquet(f"{root}/{name}.parquet")
    return {key: read_table(spark, root, name) for name, key in STORED.items()} | {"root": root}


def golden_store(spark, golden, work):
    """A new store over the golden tables."""
    return IngestStore(spark, golden["root"], f"{work}/store")


def test_sql_surface(spark, golden):
    register_sql(spark, {"events_raw": golden["raw"], "dining_orders": golden["orders"],
                         "order_items": golden["items"], "payments": golden["payments"],
                         "feedback": golden["feedback"]})
    assert spark.sql("SELECT get_latest_offset()").first()[0] == 14
    assert spark.sql("SELECT count(*) FROM daily_sales").first()[0] == 1
    m = spark.sql(f"SELECT * FROM metrics_of_order('{uid('O4')}')").first()
    assert (m["item_count"], m["total_items"], m["calculated_subtotal"]) == (0, None, None)
    checks = {r["check_name"]: r["status"] for r in spark.sql("SELECT * FROM failed_consistency_checks()").collect()}
    assert checks == {"orders_without_items": "WARNING"}
