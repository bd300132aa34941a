"""The raw log by ingestion day, runs with late files and a time limit, and replays after a reset."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.plans.ingest import (
    CHANGE_SCHEMAS, BatchResult, IngestStore, bounded_run, catch_up, ingest_capture, ingest_files,
)
from tillflow.schemas import EVENTS_RAW
from tests.golden import envelope, feedback, item, lines_frame, order, payment, t, uid, write_base
from tests.test_ingest import base_root as base_root_fixture
from tests.test_ingest import capture_events, capture_lines, observed

base_root = base_root_fixture
STORED_AT = ["created_at", "updated_at", "processed_at", "ingested_at", "ingested_by"]


def offsets(store):
    return sorted(r[0] for r in store.raw_log().select("event_offset").collect())


def hours(day, hour):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def three_days(spark, work):
    times = [hours(d, h) for d in (1, 2, 3) for h in (1, 12, 23)] + [None]
    rows = [(i, uid(f"R{i}"), "kitchen_ticket_printed", hours(1, 0), None, "{}", at, "svc") for i, at in enumerate(times)]
    root = write_base(spark, f"{work}/base", {"events_raw": spark.createDataFrame(rows, EVENTS_RAW)})
    return IngestStore(spark, root, f"{work}/store")


def paths(store):
    return {p["path"].rpartition("day=")[2]: p["path"] for p in store._raw_version()["partitions"]}


def test_retention_writes_only_the_day_it_cuts(spark, work):
    store = three_days(spark, work)
    assert store.expire_raw_log(hours(1, 1)) == (0, 10)
    assert store._raw_version() is None                                  # nothing was old enough, nothing written
    assert store.expire_raw_log(hours(1, 12)) == (1, 9)
    first = paths(store)
    assert set(first) == {"2026-03-01", "2026-03-02", "2026-03-03", "none"}
    assert store.expire_raw_log(hours(2, 12)) == (3, 6)
    second, version = paths(store), store._raw_version()
    assert {day for day in second if second[day] != first[day]} == {"2026-03-02"}
    assert store.expire_raw_log(hours(2, 12)) == (0, 6)
    assert store._raw_version() == version
    assert offsets(store) == [4, 5, 6, 7, 8, 9]
    assert store.expire_raw_log(hours(9, 0)) == (5, 1)                   # a row without a time stays
    assert offsets(store) == [9]


def add_batch(store, batch_id, at, *event_offsets):
    """A committed batch that only added raw rows."""
    rows = [(o, uid(f"B{o}"), "kitchen_ticket_printed", at, None, "{}", at, "svc") for o in event_offsets]
    store.write_change("raw", store.spark.createDataFrame(rows, EVENTS_RAW), batch_id)
    counts = BatchResult(batch_id, len(rows), 0, len(rows), 1.0, len(rows))
    fields = vars(counts) | {"started_at": at, "committed_at": at, "audit_max_id": 0}
    from tillflow.plans.ingest import CHANGE_SCHEMAS, T
    schema = T.StructType(CHANGE_SCHEMAS["commits"].fields[:-1])
    store.write_change("commits", store.spark.createDataFrame([tuple(fields[n] for n in schema.names)], schema), batch_id)


def test_batches_expire_whole_and_one_committed_meanwhile_stays(spark, work, monkeypatch):
    store = three_days(spark, work)
    add_batch(store, 0, hours(1, 5), 100, 101)
    add_batch(store, 1, hours(3, 5), 102)
    judge = IngestStore._expired_days

    def with_a_commit(self, *args):
        add_batch(self, 2, hours(1, 6), 103)
        return judge(self, *args)
    monkeypatch.setattr(IngestStore, "_expired_days", with_a_commit)
    assert store.expire_raw_log(hours(2, 0)) == (5, 8)
    assert offsets(store) == [3, 4, 5, 6, 7, 8, 9, 102, 103]


def test_late_files_and_time_limits_give_the_tables_of_one_ingest(spark, base_root, work):
    files = {
        "a": [envelope(101, *order("A1", "takeout", "LOC-ON-001", t(10, 3, 9))),
              envelope(102, *payment("PA1", "A1", "cash", 10, 1.3, 0, 11.3, 11.3)), envelope(103, "loyalty_points_earned", {"points": 1})],
        "b": [envelope(111, *order("B1", "takeout", "LOC-ON-001", t(10, 3, 9))),
              envelope(112, *item("IB1", "B1", "salad", "Salad 2", 9.00, 0, 0.00))],       # rejected
        "c": [envelope(121, *order("C1", "dine_in", "LOC-ON-002", t(10, 3, 9))), envelope(122, *feedback("FC1", "C1", 5, 9, t(10, 4, 9)))],
    }
    rows = [(f"landing/{name}", n, line, at) for name, events in files.items()
            for _, n, line, at in capture_lines([dict(e, payload_reasons=set()) for e in events])]
    lines = lines_frame(spark, rows)
    args = (spark, base_root, f"{work}/runs")
    store, first = bounded_run(*args, lines.where("capture_file = 'landing/b'"))             # lands before a
    assert (first.events, first.events_rejected) == (2, 1)
    store, runs = catch_up(*args, lines, max_events=3, time_limit_s=0, slice_events=2)
    got = [tuple(r) for r in runs.collect()]
    assert [(r[0], r[1], r[2], r[4], r[5]) for r in got] == [
        (1, 2, 0, 0, "landing/a"), (2, 2, 0, 1, "landing/c"), (3, 1, 0, 0, "landing/c")]
    assert bounded_run(*args, lines)[1] is None
    whole = ingest_capture(spark, base_root, f"{work}/whole", lines)
    for name in ("raw_log", "orders", "quarantine"):
        one, other = (getattr(s, name)().drop(*STORED_AT) for s in (store, whole))
        assert sorted(map(str, one.collect())) == sorted(map(str, other.collect())), name
    assert store.changes("violations").count() == whole.changes("violations").count() == 0


def many_files():
    """The capture of the ingest tests cut into files, with non-object data lines and a file of comments between them."""
    rows = capture_lines(capture_events())
    cut = [(f"landing/{i // 30:02}", i, line, at) for i, (_, _, line, at) in enumerate(rows)]
    at = rows[0][3]
    return cut + [("landing/00", 900, "data: [1]", at), ("landing/00a", 1, ": quiet", at), ("landing/01", 901, 'data: "ok"', at),
                  ("landing/99", 1, "data: [2]", at), ("landing/99", 2, ": end", at)]


def committed(store, name):
    """Rows of a change table with their batch, without the times at which they were stored."""
    return sorted(map(str, store.changes(name).drop(*STORED_AT, "timestamp", "new_values", "started_at", "committed_at",
                                                    "execution_time_seconds", "first_batch").collect()))


def jobs_of(spark, action):
    """What ``action`` returns, and how many Spark jobs this thread started for it."""
    group = uid(str(action))
    spark.sparkContext.setJobGroup(group, "counted")
    done = action()
    return done, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_runs_made_together_leave_what_runs_one_by_one_leave(spark, base_root, work):
    lines = lines_frame(spark, many_files())

    def one_by_one():
        while (run := bounded_run(spark, base_root, f"{work}/one", lines, max_events=4))[1] is not None:
            pass
        return run[0]
    one, many = jobs_of(spark, one_by_one)
    (both, runs), few = jobs_of(spark, lambda: catch_up(spark, base_root, f"{work}/both", lines, max_events=4))
    assert 2 * few < many
    for name in CHANGE_SCHEMAS:
        assert committed(both, name) == committed(one, name), name
    ledgers = [sorted(map(tuple, spark.read.parquet(s.path("progress")).collect())) for s in (one, both)]
    assert ledgers[0] == ledgers[1]
    assert [r.run_no for r in runs.orderBy("run_no").collect()] == list(range(1, one.last_committed_batch() + 2))
    assert bounded_run(spark, base_root, f"{work}/both", lines)[1] is None


def test_files_ingested_together_give_the_tables_of_one_ingest(spark, base_root, work):
    lines = lines_frame(spark, many_files())
    store = IngestStore(spark, base_root, f"{work}/files")
    _, jobs = jobs_of(spark, lambda: ingest_files(store, lines))
    whole, of_one = jobs_of(spark, lambda: ingest_capture(spark, base_root, f"{work}/whole", lines))
    assert jobs < 3 * of_one
    assert store.changes("commits").count() == len({r[0] for r in many_files()})
    for name in ("raw_log", "orders", "quarantine"):
        a, b = (getattr(s, name)().drop(*STORED_AT) for s in (store, whole))
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect())), name


def test_stopped_commit_keeps_the_first_runs_and_loses_nothing(spark, base_root, work, monkeypatch):
    lines = lines_frame(spark, many_files())
    commit = IngestStore.commit_batches

    def stopped(self, rows, first, last, folder):
        commit(self, rows, first, first + 1, folder)
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(IngestStore, "commit_batches", stopped)
        with pytest.raises(RuntimeError):
            catch_up(spark, base_root, f"{work}/store", lines, max_events=4)
    store, _ = catch_up(spark, base_root, f"{work}/store", lines, max_events=4)
    whole = ingest_capture(spark, base_root, f"{work}/whole", lines)
    for name in ("raw_log", "orders", "quarantine"):
        a, b = (getattr(s, name)().drop(*STORED_AT) for s in (store, whole))
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect())), name
    assert store.changes("violations").count() == whole.changes("violations").count()
