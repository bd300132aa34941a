"""Stream frames: export then decode gives the envelopes back; junk is skipped."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tillflow.schemas import SSE_CAPTURE
from tillflow.sources.sse import (
    capture_file_summary, capture_violations, decode_capture, encode_frames, events_page, write_frames,
)
from tests.golden import golden_envelopes, raw_frame


def frames_to_lines(spark, frames):
    rows = []
    for r in frames.orderBy("event_offset").collect():
        rows.append(r["frame"])
    text = "".join(rows)
    lines = [("f.sse", i + 1, line, None) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(lines, SSE_CAPTURE)


def test_round_trip(spark):
    raw = raw_frame(spark, golden_envelopes())
    decoded = decode_capture(frames_to_lines(spark, encode_frames(raw)))
    got = {r["offset"]: (r["event_id"], r["event_type"], r["ts"], r["partition_key"],
                         json.loads(r["payload"])) for r in decoded.collect()}
    want = {r["event_offset"]: (r["event_id"], r["event_type"], r["ts"], r["partition_key"],
                                json.loads(r["payload"])) for r in raw.collect()}
    assert got == want


def test_frame_shape(spark):
    raw = raw_frame(spark, golden_envelopes()[:1])
    frame = encode_frames(raw).first()["frame"]
    head, event, data, end = frame.split("\n", 3)
    assert head == "id: 1" and event == "event: order_created" and end == "\n"
    env = json.loads(data[len("data: "):])
    assert list(env) == ["offset", "event_id", "event_type", "ts", "partition_key", "payload"]
    assert env["ts"].endswith("+00:00") and isinstance(env["payload"], dict)


def test_crlf_and_copies(spark):
    env = golden_envelopes()[0]
    line = "data: " + json.dumps(env, separators=(",", ":"))
    rows = [("a.sse", 1, line + "\r", None), ("a.sse", 1, line + "\r", None), ("a.sse", 2, "\r", None),
            ("a.sse", 3, ": ping", None)]
    df = spark.createDataFrame(rows, SSE_CAPTURE)
    assert decode_capture(df).count() == 1
    s = capture_file_summary(df).first()
    assert (s["lines"], s["data_lines"], s["decoded_events"], s["comment_lines"], s["crlf"]) == (
        3, 1, 1, 1, True)


def test_wrong_types_are_null(spark):
    # A made-up envelope with wrongly typed fields.
    rows = [("a", 1, 'data: {"offset":"7","event_id":"x","ts":"nope","payload":null}', None),
            ("a", 2, 'data: {"offset":8,"event_id":7,"event_type":["x"],"partition_key":null}', None)]
    got = {r["line_no"]: r for r in decode_capture(spark.createDataFrame(rows, SSE_CAPTURE)).collect()}
    r = got[1]
    assert r["offset"] is None and r["ts"] is None and r["payload"] is None and r["event_id"] == "x"
    r = got[2]
    assert r["offset"] == 8 and r["event_id"] is None and r["event_type"] is None
    assert r["partition_key"] is None


def test_events_page(spark):
    raw = raw_frame(spark, golden_envelopes())
    page = events_page(raw, since=10, limit=3).collect()
    assert [r["offset"] for r in page] == [11, 12, 13]
    assert {r["next_since"] for r in page} == {13}
    assert events_page(raw, since=14).count() == 0


def test_only_one_strict_json_value_decodes(spark):
    # Made-up lines: text after the value, joined objects, single quotes, and a very long string.
    bad = ['{"offset":1} trailing', '{"offset":1}{"offset":2}', '{"offset":1}}', "{'offset':1}", '{"offset":1}] x [', '{"a":1},"b":2']
    good = ['{"offset":7,"offset":8}', '{"offset":9}']
    texts = ["data: " + x for x in [*bad, *good, '"' + "x" * 1_000_000 + '"', "[1]", "0", "null"]]
    lines = spark.createDataFrame([("f", i, x, None) for i, x in enumerate(texts)], SSE_CAPTURE)
    assert {r["line_no"] for r in decode_capture(lines).collect()} == {6, 7}
    assert {r["line_no"] for r in capture_violations(lines).collect()} == {8, 9}


def test_written_frames_end_in_a_blank_line(spark, work):
    frames = encode_frames(raw_frame(spark, golden_envelopes()))
    write_frames(frames, f"{work}/frames", 1)
    text = "\n".join(r[0] for r in spark.read.text(f"{work}/frames").coalesce(1).collect()) + "\n"
    assert text == "".join(r["frame"] for r in frames.orderBy("event_offset").collect())
