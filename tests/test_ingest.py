"""Capture ingest against the sequential model, across batch splits, retries and modes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tillflow.plans import rebuild
from tillflow.plans.ingest import IngestRejected, IngestStore, apply_batch
from tillflow.sources.sse import capture_violations, decode_capture
from tests import ingest_model
from tests.golden import (
    INGESTED_AT, envelope, golden_envelopes, item, order, payment, feedback, raw_frame, t, uid,
    write_base,
)


def capture_events():
    """Made-up capture events covering the write rules, in arrival order."""
    g = {e["offset"]: e for e in golden_envelopes()}
    ev = []

    def add(env, reasons=()):
        env = dict(env)
        env["payload_reasons"] = set(reasons)
        ev.append(env)

    add(g[4])                                                        # redelivered payment
    add(envelope(15, *order("O1", "delivery", "LOC-ON-001", t(10, 1, 12, 5))))   # re-sent order
    add(envelope(16, *payment("PAY1", "O1", "credit_card", 33.50, 4.36, 12.14, 50.00, 50.00)))
    add(envelope(1, *order("O5", "takeout", "LOC-ON-003", t(10, 2, 9)), event_id=uid("E1-restart")))
    add(envelope(17, g[1]["event_type"], g[1]["payload"], event_id=g[1]["event_id"]))  # id reused
    add(envelope(18, *item("I9", "O6", "salad", "Salad 2", 9.00, 1, 9.00)))   # before its order
    add(envelope(19, *order("O6", "dine_in", "LOC-ON-004", t(10, 2, 11))))
    add(envelope(20, *payment("PAY6", "O6", "debit", 9.00, 1.17, 1.00, 11.17, 11.17)))
    add(envelope(21, *item("I10", "O1", "salad", "Salad 2", 9.00, 0, 0.00)), ["qty_not_positive"])
    add(envelope(22, *feedback("FB9", "O1", 6, 9, t(10, 3, 9))), ["rating_out_of_range"])
    add(envelope(23, *payment("PAY7", "O2", "cash", 1, 0.13, 0, 1.13, 0)), ["amount_not_positive"])
    add(envelope(24, *item("I11", "O1", "salad", "Salad 2", 100000000, 1, 9.00)),
        ["unit_price_invalid"])
    bad = order("O7", "dine_in", "LOC-ON-001", t(10, 2, 1))
    bad[1]["order_id"] = "not-a-uuid"
    add(envelope(25, *bad), ["order_id_not_uuid"])
    add(envelope(26, *order("O8", "drive_thru", "LOC-ON-001", t(10, 2, 1))), ["service_type_invalid"])
    add(envelope(27, "order_created", None), ["payload_missing"])
    upper = payment("PAY5", "O2", "cash", 17.00, 2.21, 0.00, None, 19.21)
    upper[1]["order_id"] = uid("O2").upper()
    del upper[1]["total"]
    add(envelope(28, *upper))                                       # amount without total
    add(envelope(29, *feedback("FB7", None, 3, 7, t(10, 3, 1))))    # feedback without order
    add(envelope(30, *order("O9", "takeout", "LOC-ON-005", t(10, 3, 2)), event_id=uid("E30")))
    add(envelope(31, *order("O10", "takeout", "LOC-ON-005", t(10, 3, 2)), event_id=uid("E30")))
    add(envelope(30, *order("O9", "takeout", "LOC-ON-005", t(10, 3, 2)), event_id=uid("E30")))   # first offset again
    unknown = envelope(32, "kitchen_ticket_printed", {"station": "grill"})
    unknown["partition_key"] = None
    add(unknown)
    return ev


# Deliberately broken capture lines, made up for the test.
JUNK = ["retry: 3000", "data: {bad", 'data:{"offset":15}', "data: {}", ": ping", "data: [1]",
        'data: {"offset":33,"event_id":"x",', 'data: "ts":"2025-10-01T12:00:00+00:00"}', "data: null",
        "data: 0"]


def capture_lines(events, files=1):
    """Frames of ``events`` with junk lines mixed in, spread over ``files`` files."""
    rows, per = [], -(-len(events) // files)
    for f in range(files):
        n = 1
        name = f"landing/cap-{f:04d}.sse"
        chunk = events[f * per:(f + 1) * per]
        for j, e in enumerate(chunk):
            env = {k: v for k, v in e.items() if k != "payload_reasons"}
            text = [f"id: {env['offset']}", f"event: {env['event_type']}",
                    "data: " + json.dumps(env, separators=(",", ":")), ""]
            if f == 0 and j < len(JUNK):
                text.insert(0, JUNK[j])
            for line in text:
                rows.append((name, n, line + ("\r" if f == 1 else ""), INGESTED_AT))
                n += 1
    return rows


@pytest.fixture(scope="module")
def base_root(spark):
    from tillflow.session import new_work_dir
    raw = raw_frame(spark, golden_envelopes())
    root = new_work_dir(spark, "base")
    write_base(spark, root, {
        "events_raw": raw, "dining_orders": rebuild.rebuild_orders(raw),
        "order_items": rebuild.rebuild_items(raw), "payments": rebuild.rebuild_payments(raw),
        "feedback": rebuild.rebuild_feedback(raw), "audit_log": rebuild.rebuild_audit(raw)})
    return root


def expected():
    base_raw = [(e["offset"], e["event_id"], e["event_type"], e["payload"]) for e in golden_envelopes()]
    base_orders = {uid(o): {"service_type": s, "total": tot} for o, s, tot in [
        ("O1", "dine_in", ingest_model.money(43.86)), ("O2", "takeout", ingest_model.money(19.21)),
        ("O3", "delivery", None), ("O4", "dine_in", None)]}
    return ingest_model.run(base_raw, base_orders,
                            {uid(i) for i in ("I1", "I2", "I3", "I4")},
                            {uid("PAY1"): ingest_model.money(43.86), uid("PAY2"): ingest_model.money(19.21)},
                            {uid(f) for f in ("FB1", "FB2", "FB3")}, capture_events())


def ingest(spark, base_root, work, rows, batches):
    store = IngestStore(spark, base_root, f"{work}/store")
    files = sorted({r[0] for r in rows})
    groups = [files[i::1] for i in range(0)] or [files[i * len(files) // batches:(i + 1) * len(files) // batches]
                                                 for i in range(batches)]
    df = spark.createDataFrame(rows, "capture_file string, line_no bigint, line string, landed_at timestamp")
    for b, names in enumerate(groups):
        part = df.where(F.col("capture_file").isin(names))
        apply_batch(store, decode_capture(part), b, violations=capture_violations(part), user="tester")
    return store


def observed(store):
    orders = {r["order_id"]: {"service_type": r["service_type"], "total": r["total"]}
              for r in store.orders().collect()}
    audit = [(r["operation"], r["table_name"], r["record_id"],
              ingest_model.money(json.loads(r["new_values"]).get("total"))
              if r["table_name"] == "analytics.orders" and r["operation"] == "UPDATE" else None)
             for r in store.audit_added().orderBy("id").collect()]
    return {
        "raw": store.raw_log().count(),
        "orders": orders,
        "items": {r[0] for r in store.table("order_items").select("order_item_id").collect()},
        "payments": {r["payment_id"]: r["amount"] for r in store.table("payments").collect()},
        "feedback": {r[0] for r in store.table("feedback").select("feedback_id").collect()},
        "quarantine": sorted(sorted(r["reasons"]) for r in store.quarantine().collect()),
        "audit": audit,
    }


@pytest.mark.parametrize("files,batches", [(1, 1), (2, 2)])
def test_ingest_matches_model(spark, base_root, work, files, batches):
    exp = expected()
    store = ingest(spark, base_root, work, capture_lines(capture_events(), files), batches)
    got, metrics = observed(store), store.metrics().first()
    assert (metrics["events_processed"], metrics["events_rejected"], metrics["raw_rows_added"]) == (
        len(capture_events()) + 1, len(exp["quarantine"]), len(exp["new_raw"]))      # and one non-object line
    assert got["raw"] == 14 + len(exp["new_raw"])
    assert got["orders"] == exp["orders"]
    assert got["items"] == exp["items"]
    assert got["payments"] == exp["payments"]
    assert got["feedback"] == exp["feedback"]
    assert got["quarantine"] == sorted(sorted(r) for r in exp["quarantine"].values())
    assert got["audit"] == exp["audit"]


def test_audit_ids_above_stored_and_increasing(spark, base_root, work):
    store = ingest(spark, base_root, work, capture_lines(capture_events()), 1)
    top = store.base("audit_log").agg(F.max("id")).first()[0]
    ids = [r["id"] for r in store.audit_added().orderBy("id").collect()]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_retried_batch_adds_nothing(spark, base_root, work):
    rows = capture_lines(capture_events())
    store = ingest(spark, base_root, work, rows, 1)
    before = observed(store)
    df = spark.createDataFrame(rows, "capture_file string, line_no bigint, line string, landed_at timestamp")
    apply_batch(store, decode_capture(df), 0, violations=capture_violations(df), user="tester")
    assert observed(store) == before


def test_fail_mode_writes_nothing(spark, base_root, work):
    store = IngestStore(spark, base_root, f"{work}/store")
    df = spark.createDataFrame(capture_lines(capture_events()),
                               "capture_file string, line_no bigint, line string, landed_at timestamp")
    with pytest.raises(IngestRejected):
        apply_batch(store, decode_capture(df), 0, violations=capture_violations(df), on_violation="fail")
    assert store.last_committed_batch() == -1
    assert store.raw_log().count() == 14


def test_non_object_lines_are_violations(spark):
    df = spark.createDataFrame([(f"f", i, line, None) for i, line in enumerate(JUNK)],
                               "capture_file string, line_no bigint, line string, landed_at timestamp")
    assert decode_capture(df).count() == 0
    assert [r["data"] for r in capture_violations(df).collect()] == ["[1]"]


def test_custom_handler_replaces_builtin(spark, base_root, work):
    events = [envelope(40, *feedback("FB40", "O1", 5, 9, t(10, 4, 1)))]
    df = spark.createDataFrame(capture_lines([dict(e, payload_reasons=set()) for e in events]),
                               "capture_file string, line_no bigint, line string, landed_at timestamp")
    store = IngestStore(spark, base_root, f"{work}/store")
    seen = {}

    def handler(ev):
        seen["n"] = ev.count()
        return {"guest_notes": ev.select("offset", "event_id")}
    apply_batch(store, decode_capture(df), 0, handlers={"feedback_submitted": handler})
    assert seen["n"] == 1
    assert store.raw_log().count() == 15
    assert store.table("feedback").count() == 3
    assert spark.read.parquet(f"{store.path('custom')}/guest_notes").count() == 1


def test_bounded_runs_continue_where_they_stopped(spark, base_root, work):
    from tillflow.plans.ingest import bounded_run
    rows = capture_lines(capture_events())
    df = spark.createDataFrame(rows, "capture_file string, line_no bigint, line string, landed_at timestamp")
    runs = []
    while True:
        store, result = bounded_run(spark, base_root, f"{work}/store", df, max_events=7, user="tester")
        if result is None:
            break
        runs.append(result.events_processed)
    assert len(runs) == 3
    assert observed(store)["orders"] == expected()["orders"]
    assert observed(store)["quarantine"] == sorted(sorted(r) for r in expected()["quarantine"].values())


def test_run_stopped_before_its_commit_is_done_again(spark, base_root, work, monkeypatch):
    from tests.golden import lines_frame
    from tillflow.plans import ingest as plans
    df = lines_frame(spark, capture_lines(capture_events()))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(plans, "apply_batch", stopped)
        with pytest.raises(RuntimeError):
            plans.bounded_run(spark, base_root, f"{work}/store", df, max_events=7)
    _, again = plans.bounded_run(spark, base_root, f"{work}/store", df, max_events=7)
    _, undisturbed = plans.bounded_run(spark, base_root, f"{work}/other", df, max_events=7)
    assert (again.events_processed, again.raw_rows_added) == (undisturbed.events_processed, undisturbed.raw_rows_added)
