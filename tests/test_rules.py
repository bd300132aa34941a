"""Each validation rule fires on a made-up bad value, and only that rule."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F
from tillflow.operators.checks import check_constraints_stored
from tillflow.operators.events import raw_payload_violations
from tillflow.schemas import EVENTS_RAW, FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS
from tests.golden import GOLDEN, uid

TS = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)


def payload_of(event_type):
    return dict(next(p for et, p in GOLDEN if et == event_type))


def reasons_for(spark, event_type, change):
    """Reasons raised for a golden payload of ``event_type`` after ``change``."""
    body = payload_of(event_type)
    change(body)
    raw = spark.createDataFrame([(1, uid("X"), event_type, TS, "LOC-ON-001", json.dumps(body), TS, "t")],
                                EVENTS_RAW)
    rows = raw_payload_violations(raw).collect()
    return rows[0]["reasons"] if rows else []


def test_valid_payloads_have_no_reasons(spark):
    for et in ("order_created", "order_item_added", "payment_captured", "feedback_submitted"):
        assert reasons_for(spark, et, lambda b: None) == []


def test_payload_rules(spark):
    cases = [
        ("order_item_added", lambda b: b.update(qty=0), ["qty_not_positive"]),
        ("order_item_added", lambda b: b.update(qty="2"), []),
        ("order_item_added", lambda b: b.update(unit_price=100000000), ["unit_price_invalid"]),
        ("order_item_added", lambda b: b.update(unit_price="15.00"), []),
        ("order_item_added", lambda b: b.update(extended_price=-1), ["extended_price_negative"]),
        ("order_item_added", lambda b: b.pop("category"), ["category_missing"]),
        ("feedback_submitted", lambda b: b.update(rating=6), ["rating_out_of_range"]),
        ("feedback_submitted", lambda b: b.update(nps=None), []),
        ("feedback_submitted", lambda b: b.update(created_ts="yesterday"), ["created_ts_invalid"]),
        ("payment_captured", lambda b: b.update(amount=0), ["amount_not_positive"]),
        ("payment_captured", lambda b: b.pop("total"), []),
        ("payment_captured", lambda b: b.update(order_id="ORDER-1"), ["order_id_not_uuid"]),
        ("payment_captured", lambda b: b.update(order_id=uid("O1").upper()), []),
        ("order_created", lambda b: b.update(service_type="drive_thru"), ["service_type_invalid"]),
        ("order_created", lambda b: b.pop("visit_id"), []),
        ("order_created", lambda b: b.update(order_ts="2025-10-01T12:05:00-05:00"), []),
        ("order_created", lambda b: b.pop("order_id"), ["order_id_missing"]),
    ]
    for et, change, want in cases:
        assert reasons_for(spark, et, change) == want, (et, want)


def test_non_object_payloads(spark):
    rows = [(1, uid("A"), "order_created", TS, None, "null", TS, "t"),
            (2, uid("B"), "order_created", TS, None, "[1]", TS, "t"),
            (3, uid("C"), "loyalty_points_earned", TS, None, "[1]", TS, "t")]
    got = {r["event_offset"]: r["reasons"] for r in
           raw_payload_violations(spark.createDataFrame(rows, EVENTS_RAW)).collect()}
    assert got == {1: ["payload_not_object"], 2: ["payload_not_object"]}


def test_stored_constraints(spark):
    good = uid("G")
    orders = spark.createDataFrame([
        (good, None, "dine_in", TS, "L", None, None, None, None, TS, TS),
        (uid("BAD1"), "Not-A-UUID", "drive_thru", TS, None, None, None, None, None, TS, TS),
    ], ORDERS)
    items = spark.createDataFrame([
        (uid("I"), good, None, "c", "n", D("1.00"), 1, D("1.00"), TS),
        (uid("I2"), "ABCDEF00-0000-4000-8000-00000000000A", None, "c", "n", D("0.00"), 0, D("-1.00"), TS),
    ], ORDER_ITEMS)
    payments = spark.createDataFrame([(uid("P"), good, "cash", None, D("0.00"), None, TS)], PAYMENTS)
    feedback = spark.createDataFrame([(uid("F"), None, None, 0, 11, None, TS, TS),
                                      (uid("F2"), None, None, None, None, None, TS, TS)], FEEDBACK)
    got = {(r["table_name"], r["record_id"]): r["reasons"] for r in
           check_constraints_stored(orders, items, payments, feedback).collect()}
    assert got == {
        ("dining_orders", uid("BAD1")): ["visit_id_not_uuid", "location_code_null", "service_type_invalid"],
        ("order_items", uid("I2")): ["order_id_not_uuid", "unit_price_not_positive", "qty_not_positive",
                                     "extended_price_negative"],
        ("payments", uid("P")): ["amount_not_positive"],
        ("feedback", uid("F")): ["rating_out_of_range", "nps_out_of_range"],
    }


def test_fractions_and_trailing_newlines_are_rejected(spark):
    from tillflow.functions.values import is_uuid, parse_int
    uuid = "0b8ebd6e-7dbd-46c5-af79-c48b28d2891b"
    row = spark.range(1).select(*(parse_int(F.lit(x)) for x in ("3", "3.0", "2.5", "0.5", "x")),
                                is_uuid(F.lit(uuid)), is_uuid(F.lit(uuid + "\n"))).first()
    assert tuple(row) == (3, 3, None, None, None, True, False)
