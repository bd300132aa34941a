"""The refreshed sales report, restored orders, outages and item pairs against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillflow.operators import monitoring, reports
from tillflow.plans.ingest import IngestStore, ingest_lines
from tillflow.plans.refresh import refresh_daily_sales, report_changes, stored_daily_sales
from tillflow.plans.restore import find_orders, restore_orders
from tillflow.schemas import EVENTS_RAW, ORDER_ITEMS, ORDERS
from tillflow.sources.sse import decode_capture, encode_frames
from tillflow.sources.tables import read_table
from tests.golden import INGESTED_AT, lines_frame, t, uid
from tests.test_ingest import base_root as base_root_fixture
from tests.test_ingest import capture_events, capture_lines

base_root = base_root_fixture


def rows(df):
    return sorted(map(str, df.collect()))


def test_refreshed_report_equals_a_full_one(spark, base_root, work):
    store = IngestStore(spark, base_root, f"{work}/store")
    old, covered = stored_daily_sales(store)
    assert covered == 0
    old_rows = rows(old)
    assert refresh_daily_sales(store).count() == 0
    ingest_lines(store, lines_frame(spark, capture_lines(capture_events())))
    full = reports.daily_sales(store.orders())
    assert rows(refresh_daily_sales(store)) == rows(report_changes(reports.daily_sales(store.base("dining_orders")), full))
    new, covered = stored_daily_sales(store)
    assert covered == 1 and rows(new) == rows(full) != old_rows
    assert refresh_daily_sales(store).count() == 0


def test_orders_are_restored_once(spark, base_root):
    raw, orders, items, payments, feedback = (read_table(spark, base_root, n) for n in (
        "events_raw", "dining_orders", "order_items", "payments", "feedback"))
    lost = orders.where(~F.col("order_id").isin(uid("O1"), uid("O3"), uid("O4")))            # nothing names O4
    raw = raw.where(~F.col("payload").contains(uid("O3")))
    found = find_orders(lost, raw, items, payments, feedback)
    got = {r["order_id"]: (r["status"], r["total"] is None, r["lines"], r["payments"], r["feedbacks"]) for r in found.collect()}
    assert got == {uid("O1"): ("restored", False, 2, 1, 1), uid("O3"): ("lost", True, 1, 0, 0)}
    complete, audit = restore_orders(lost, found, t(10, 5, 1), "tester")
    assert [r["record_id"] for r in audit.collect()] == [uid("O1")]
    again = find_orders(complete, raw, items, payments, feedback)
    assert [(r["order_id"], r["status"]) for r in again.collect()] == [(uid("O3"), "lost")]


def test_outages_equal_a_plain_loop(spark):
    start = dt.datetime(2026, 3, 1, 23, 40, tzinfo=dt.timezone.utc)
    minutes = [0, 4, 9, 14.5, 31, 31, 36, 3000, 3001]                                       # gaps cross midnight and a whole day
    stored = [start + dt.timedelta(minutes=m) for m in minutes]
    made = [(s, s - dt.timedelta(minutes=back)) for s in stored for back in (0, 1, 7, 100)]
    log = [(i, "", "", ts, "", "", s, "") for i, (s, ts) in enumerate(made)] + [(99, "", "", start, "", "", None, "")]
    times = sorted(set(stored))
    expected = [(a, b, (b - a).total_seconds() / 60, sum(a < ts < b <= s for s, ts in made))
                for a, b in zip(times, times[1:]) if b - a > dt.timedelta(minutes=5)]
    got = monitoring.ingest_outages(spark.createDataFrame(log, EVENTS_RAW)).collect()
    assert [(r[0].astimezone(dt.timezone.utc), r[1].astimezone(dt.timezone.utc), r[2], r[3]) for r in got] == expected
    assert monitoring.ingest_outages(spark.createDataFrame([], EVENTS_RAW)).collect() == []


def test_pairs_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(reports, "WIDE_BASKET", 6)
    baskets = {f"o{i}": [f"dish {i % 3}", f"dish {i % 4}", "Crème"] for i in range(12)}
    baskets |= {"wide": [f"dish {i}" for i in range(40)], "same": ["tea", "tea"], "none": []}
    orders = [(o, None, "takeout", t(10, 1, 9), "L", None, None, None, None if o == "o3" else 1, None, None) for o in baskets]
    items = [(f"{o}-{i}", o, "", "food", name, 1, 1, 1, None) for o, names in baskets.items() for i, name in enumerate(names)]
    from decimal import Decimal
    money = lambda row: tuple(Decimal(1) if x == 1 and i in (5, 7, 8) else x for i, x in enumerate(row))
    paid = [sorted(set(names)) for o, names in baskets.items() if names and o != "o3"]
    one = Counter(x for b in paid for x in b)
    expected = {p: (n, one[p[0]], one[p[1]], n * len(paid) / (one[p[0]] * one[p[1]]))
                for p, n in Counter(p for b in paid for p in combinations(b, 2)).items()}
    got = reports.menu_pairs(spark.createDataFrame(map(money, items), ORDER_ITEMS), spark.createDataFrame(map(money, orders), ORDERS))
    assert {(r.item_a, r.item_b): (r.orders, r.orders_a, r.orders_b, r.lift) for r in got.collect()} == expected


def test_payload_with_a_repeated_key_survives_export(spark):
    payloads = ['{"a": 1, "a": 2}', '{"b": {"c": [1, null]}}', "{}"]
    raw = spark.createDataFrame([(i, uid(f"X{i}"), "order_created", INGESTED_AT, None, p, INGESTED_AT, "") for i, p in enumerate(payloads)],
                                EVENTS_RAW)
    lines = [(r["event_offset"], line) for r in encode_frames(raw).collect() for line in r["frame"].split("\n")]
    events = decode_capture(lines_frame(spark, [("f", n, line, INGESTED_AT) for n, (_, line) in enumerate(lines)]))
    assert {r["offset"]: r["payload"].replace(" ", "") for r in events.collect()} == {i: p.replace(" ", "") for i, p in enumerate(payloads)}
