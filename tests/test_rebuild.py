"""Raw-log replay against a sequential loop over the stored sample log."""

from __future__ import annotations

import json
import os
from decimal import Decimal, ROUND_HALF_UP

import pytest

from tillflow.plans import rebuild
from tillflow.sources.tables import read_table


def money(v):
    if v is None:
        return None
    return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def replay(rows, valid):
    """Apply events in offset order with plain dictionaries (the write rules, row by row)."""
    orders, items, payments, feedback, audit = {}, {}, {}, {}, []
    for r in sorted(rows, key=lambda r: r["event_offset"]):
        off = r["event_offset"]
        if off not in valid:
            continue
        p = json.loads(r["payload"])
        et = r["event_type"]
        oid = p.get("order_id").lower() if p.get("order_id") else None
        if et == "order_created" and oid not in orders:
            orders[oid] = {"service_type": p["service_type"], "total": None, "tip": None}
            audit.append((off * 3, "INSERT", oid))
        elif et == "payment_captured" and oid in orders:
            orders[oid]["total"] = money(p.get("total"))
            orders[oid]["tip"] = money(p.get("tip"))
            audit.append((off * 3 + 1, "UPDATE", oid))
            pid = p["payment_id"].lower()
            if pid not in payments:
                payments[pid] = money(p["amount"])
                audit.append((off * 3 + 2, "INSERT", oid))
        elif et == "order_item_added" and oid in orders:
            items.setdefault(p["order_item_id"].lower(), (oid, p["qty"]))
        elif et == "feedback_submitted" and (oid is None or oid in orders):
            feedback.setdefault(p["feedback_id"].lower(), oid)
    return orders, items, payments, feedback, audit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_loop(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    raw = read_table(spark, root, "events_raw")
    rows = raw.collect()
    valid = {r[0] for r in rebuild.valid_events(raw).select("event_offset").collect()}
    orders, items, payments, feedback, audit = replay(rows, valid)

    got = {r["order_id"]: {"service_type": r["service_type"], "total": r["total"], "tip": r["tip"]}
           for r in rebuild.rebuild_orders(raw).collect()}
    assert got == orders
    got_items = {r["order_item_id"]: (r["order_id"], r["qty"]) for r in rebuild.rebuild_items(raw).collect()}
    assert set(got_items) == set(items)
    assert all(got_items[k][0] == items[k][0] for k in items)
    assert {r["payment_id"]: r["amount"] for r in rebuild.rebuild_payments(raw).collect()} == payments
    assert {r["feedback_id"]: r["order_id"] for r in rebuild.rebuild_feedback(raw).collect()} == feedback
    got_audit = sorted((r["id"], r["operation"], r["record_id"])
                       for r in rebuild.rebuild_audit(raw).collect())
    assert got_audit == sorted(audit)


def test_replay_differences_name_the_differing_amounts(spark):
    kind = "order_id string, subtotal decimal(10,2), tax decimal(10,2), tip decimal(10,2), total decimal(10,2)"

    def table(*rows):
        return spark.createDataFrame([(r[0], *map(money, r[1:])) for r in rows], kind)
    replayed = table(("same", 1, 1, 1, 3), ("unpaid", None, None, None, None), ("tip", 1, 1, 1, 3), ("log only", 1, 1, 1, 3))
    stored = table(("same", 1, 1, 1, 3), ("unpaid", None, None, None, None), ("tip", 1, 1, 2, 3), ("old", 1, 1, 1, 3))
    late = table(("same", 1, 1, 1, 3), ("unpaid", 0, None, None, 0), ("tip", 1, 1, 1, 3), ("SAME", 9, 9, 9, 9))
    got = {tuple(r[:4]) + (tuple(r[4]),) for r in rebuild.replay_differences(replayed, {"a": stored, "b": late}).collect()}
    assert got == {("a", "tip", money(3), money(3), ("tip",)), ("b", "unpaid", money(0), None, ("subtotal", "total"))}
