"""A small sequential model of the ingest write rules, one event at a time.

It is the brute-force reference for the Spark ingest: the same rules applied
in a plain loop over dictionaries.  Payload rules are not re-implemented
here; each test event states the payload reasons it should get.
"""

from __future__ import annotations

from decimal import Decimal, ROUND_HALF_UP


def money(v):
    if v is None:
        return None
    return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def run(base_raw, base_orders, base_items, base_payments, base_feedback, events):
    """Apply ``events`` (arrival order) and return the resulting state.

    base_raw: list of (offset, event_id, event_type, payload dict)
    base_orders: {order_id: {"service_type":..., "total":...}}
    events: dicts with offset, event_id, event_type, payload, payload_reasons
    """
    raw_offsets = {o for o, _, _, _ in base_raw}
    stored_ids = {}
    for o, e, _, _ in base_raw:
        stored_ids.setdefault(e.lower(), set()).add(o)
    known = set(base_orders) | {p["order_id"].lower() for _, _, et, p in base_raw
                                if et == "order_created" and p and p.get("order_id")}
    orders = {k: dict(v) for k, v in base_orders.items()}
    items, payments, feedback = set(base_items), dict(base_payments), set(base_feedback)
    seen = {}
    new_raw, quarantine, audit = [], {}, []
    for i, ev in enumerate(events):
        reasons = set(ev.get("payload_reasons", ()))
        eid = ev["event_id"].lower() if ev.get("event_id") else None
        off = ev.get("offset")
        if eid is not None and off is not None:
            if min(stored_ids[eid]) != off if eid in stored_ids else seen.setdefault(eid, off) != off:
                reasons.add("event_id_reused")
        p = ev.get("payload") or {}
        et = ev["event_type"]
        oid = p.get("order_id").lower() if isinstance(p.get("order_id"), str) else None
        if et in ("order_item_added", "payment_captured") or (et == "feedback_submitted" and oid):
            if oid is not None and oid not in known and "order_id_not_uuid" not in reasons:
                reasons.add("order_missing")
        if reasons:
            quarantine[i] = reasons
            continue
        if off not in raw_offsets:
            raw_offsets.add(off)
            new_raw.append(off)
        if et == "order_created":
            known.add(oid)
            if oid not in orders:
                orders[oid] = {"service_type": p["service_type"], "total": None}
                audit.append(("INSERT", "analytics.orders", oid, None))
        elif et == "payment_captured":
            if oid in orders:
                orders[oid]["total"] = money(p.get("total"))
                audit.append(("UPDATE", "analytics.orders", oid, money(p.get("total"))))
            pid = p["payment_id"].lower()
            if pid not in payments:
                payments[pid] = money(p["amount"])
                audit.append(("INSERT", "analytics.payments", oid, None))
        elif et == "order_item_added":
            items.add(p["order_item_id"].lower())
        elif et == "feedback_submitted":
            feedback.add(p["feedback_id"].lower())
    return {"new_raw": new_raw, "orders": orders, "items": items, "payments": payments,
            "feedback": feedback, "quarantine": quarantine, "audit": audit}
