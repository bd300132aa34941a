"""A hand-built order-event log with hand-computed expected results.

All ids, locations and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import EVENTS_RAW, SSE_CAPTURE, TABLES

UTC = dt.timezone.utc


def uid(label: str) -> str:
    """A fixed UUID standing for a label such as O1 or PAY1."""
    n = sum(ord(c) * 131 ** i for i, c in enumerate(label)) % (16 ** 12)
    return f"00000000-0000-4000-8000-{n:012x}"


def t(month: int, day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, minute, tzinfo=UTC)


def iso(ts: dt.datetime) -> str:
    return ts.isoformat()


def order(o, service, loc, ts):
    return ("order_created", {"order_id": uid(o), "visit_id": uid("V" + o), "service_type": service,
                              "order_ts": iso(ts), "location_code": loc})


def item(i, o, cat, name, price, qty, ext):
    return ("order_item_added", {"order_item_id": uid(i), "order_id": uid(o), "menu_item_id": uid("M" + i),
                                 "category": cat, "item_name": name, "unit_price": price, "qty": qty,
                                 "extended_price": ext})


def payment(p, o, method, sub, tax, tip, total, amount, **extra):
    body = {"payment_id": uid(p), "order_id": uid(o), "method": method,
            "provider": None if method == "cash" else "VISA", "amount": amount,
            "auth_code": None if method == "cash" else "A1B2C3", "subtotal": sub, "tax": tax,
            "tip": tip, "total": total, "location_code": "LOC-ON-001"}
    body.update(extra)
    return ("payment_captured", body)


def feedback(f, o, rating, nps, created):
    return ("feedback_submitted", {"feedback_id": uid(f), "order_id": uid(o) if o else None,
                                   "customer_id": uid("C" + f), "rating": rating, "nps": nps,
                                   "comment": None, "created_ts": iso(created)})


GOLDEN = [
    order("O1", "dine_in", "LOC-ON-001", t(10, 1, 12, 5)),
    item("I1", "O1", "burger", "Burger 7", 15.00, 2, 30.00),
    item("I2", "O1", "coffee", "Coffee 3", 3.50, 1, 3.50),
    payment("PAY1", "O1", "credit_card", 33.50, 4.36, 6.00, 43.86, 43.86),
    feedback("FB1", "O1", 5, 10, t(10, 2, 9)),
    order("O2", "takeout", "LOC-ON-001", t(10, 1, 12, 40)),
    item("I3", "O2", "burger", "Burger 7", 17.00, 1, 17.00),
    payment("PAY2", "O2", "cash", 17.00, 2.21, 0.00, 19.21, 19.21),
    feedback("FB2", "O2", 2, 6, t(10, 2, 18)),
    order("O3", "delivery", "LOC-ON-002", t(10, 1, 18, 15)),
    item("I4", "O3", "pizza", "Pizza 1", 20.00, 1, 20.00),
    order("O4", "dine_in", "LOC-ON-002", t(10, 1, 23, 30)),
    feedback("FB3", None, 4, None, t(10, 2, 20)),
    ("loyalty_points_earned", {"points": 10, "order_id": uid("O1")}),
]

INGESTED_AT = t(10, 1, 23, 59)


def envelope(offset: int, etype: str, payload, event_id: str | None = None, ts=None) -> dict:
    return {"offset": offset, "event_id": event_id or uid(f"E{offset}"), "event_type": etype,
            "ts": iso(ts or t(10, 1, 12)), "partition_key": "LOC-ON-001", "payload": payload}


def golden_envelopes(start: int = 1) -> list[dict]:
    return [envelope(start + i, et, p) for i, (et, p) in enumerate(GOLDEN)]


def raw_frame(spark: SparkSession, envelopes: list[dict], ingested_at=INGESTED_AT) -> DataFrame:
    rows = [(e["offset"], e["event_id"], e["event_type"], dt.datetime.fromisoformat(e["ts"]),
             e["partition_key"], json.dumps(e["payload"]), ingested_at, "svc_ingest")
            for e in envelopes]
    return spark.createDataFrame(rows, EVENTS_RAW)


def frame_lines(envelopes: list[dict], file: str = "cap-0001.sse", start_line: int = 1,
                crlf: bool = False) -> list[tuple]:
    """SSE frames of the envelopes as (capture_file, line_no, line, landed_at) rows."""
    out, n = [], start_line
    end = "\r" if crlf else ""
    for e in envelopes:
        for text in (f"id: {e['offset']}", f"event: {e['event_type']}",
                     "data: " + json.dumps(e, separators=(",", ":")), ""):
            out.append((file, n, text + end, INGESTED_AT))
            n += 1
    return out


def lines_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SSE_CAPTURE)


def write_base(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None) -> str:
    """Write stored tables below ``root``: the given ones, the rest empty."""
    tables = tables or {}
    for name, schema in TABLES.items():
        df = tables.get(name, spark.createDataFrame([], schema))
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
