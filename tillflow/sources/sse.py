"""Server-sent-event captures: decoding landed lines, exporting frames, paging.

A frame is ``id: N``, ``event: TYPE``, ``data: {envelope}`` and a blank line.
Only ``data: `` lines carry events.  Decoding is column expressions over the
lines, so every executor decodes its own slice of the landed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.images import IMAGE_OPTIONS
from tillflow.functions.values import parse_timestamp
from tillflow.schemas import ENVELOPE, ENVELOPE_TYPED

DATA_PREFIX = "data: "
# A JSON number equal to zero, e.g. 0, -0, 0.0 or 0e5.
_ZERO_NUMBER = r"^-?0+(\.0+)?([eE][+-]?[0-9]+)?$"


def _clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value other than null.

    Spark's parser stops after the first value.  Inside an object it has to read on to
    the end, and inside an array a second value shows.
    """
    strict = {"allowSingleQuotes": "false"}
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict).getField("v")
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    return F.coalesce(member.isNotNull() & (F.size(items) == 1), F.lit(False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each capture line: ``kind`` is event, violation, skipped or other.

    ``event``      a ``data: `` line whose JSON is an object with a field
    ``violation``  a ``data: `` line holding JSON that is neither an object
                   nor a falsy value (``[1]``, ``"ok"``)
    ``skipped``    a ``data: `` line that is unparsable or falsy JSON
                   (``{}``, ``[]``, ``null``, ``0``, ``""``, ``false``)
    ``other``      blank, ``id:``, ``event:``, ``retry:``, comment and
                   ``data:`` lines without the space

    Rows repeating a (capture_file, line_no) are copies of one line; the
    decoders below keep one of them.  Only data lines are de-duplicated, so
    the shuffle carries event lines, not comments and frame headers.
    """
    clean = _clean_line(F.col("line"))
    body = F.substring(clean, len(DATA_PREFIX) + 1, 1 << 30)
    keys = F.json_object_keys(body)
    text = F.trim(body)
    valid = _is_one_value(body)
    falsy = (text.isin("[]", "null", "false", '""') | text.rlike(_ZERO_NUMBER)
             | (F.json_array_length(body) == 0))
    kind = (F.when(~clean.startswith(DATA_PREFIX), "other")
            .when(~valid, "skipped")
            .when(keys.isNotNull() & (F.size(keys) > 0), "event")
            .when(keys.isNotNull(), "skipped")
            .when( ~F.coalesce(falsy, F.lit(False)), "violation")
            .otherwise("skipped"))
    return lines.withColumn("_body", body).withColumn("kind", kind)


def decode_capture(lines: DataFrame) -> DataFrame:
    """Capture lines to event envelopes, one row per decodable ``data: `` line.

    Columns: capture_file, line_no, offset, event_id, event_type, ts,
    partition_key, payload (JSON text, NULL when absent or null), plus any
    extra input columns such as ``landed_at``.  A field of the wrong JSON
    type is NULL (text fields are read as variants and kept only when they
    hold a JSON string); ``ts`` is parsed from ISO-8601 with its offset.
    """
    tagged = (classify_lines(lines).where(F.col("kind") == "event")
              .dropDuplicates(["capture_file", "line_no"]))
    env = F.col("_env")
    extra = [c for c in lines.columns if c not in ("capture_file", "line_no", "line")]
    return tagged.withColumn("_env", F.from_json(F.col("_body"), ENVELOPE_TYPED)).select(
        "capture_file", "line_no",
        env.getField("offset").alias("offset"),
        _json_text(env.getField("event_id")).alias("event_id"),
        _json_text(env.getField("event_type")).alias("event_type"),
        parse_timestamp(_json_text(env.getField("ts"))).alias("ts"),
        _json_text(env.getField("partition_key")).alias("partition_key"),
        env.getField("payload").alias("payload"),
        *extra)


def _json_text(v: Column) -> Column:
    """A variant's value when it is a JSON string, else NULL (numbers, objects, null)."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def capture_violations(lines: DataFrame) -> DataFrame:
    """``data: `` lines holding non-object JSON such as ``[1]``; reported, not decoded."""
    return (classify_lines(lines).where(F.col("kind") == "violation")
            .dropDuplicates(["capture_file", "line_no"])
            .select("capture_file", "line_no", F.col("_body").alias("data"),
                    F.lit("data_not_object").alias("reason")))


def capture_file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, data/decoded/junk/comment lines, CRLF use, offset range.

    Each (file, line) is first reduced to a few flags, so copies of a line
    count once and the line text never crosses the shuffle; the flags are
    then summed per file.
    """
    tagged = classify_lines(lines)
    clean = _clean_line(F.col("line"))
    env_offset = F.when(F.col("kind") == "event",
                        F.from_json(F.col("_body"), ENVELOPE).getField("offset"))
    per_line = (
        tagged.select("capture_file", "line_no", "landed_at",
                      clean.startswith("data:").alias("is_data"),
                      (F.col("kind") == "event").alias("is_event"),
                      clean.startswith(":").alias("is_comment"),
                      F.col("line").endswith("\r").alias("is_crlf"),
                      env_offset.alias("offset"))
        .groupBy("capture_file", "line_no")
        .agg(*[F.max(c).alias(c) for c in ("is_data", "is_event", "is_comment", "is_crlf",
                                           "offset")],
             F.min("landed_at").alias("landed_at"))
    )
    return (
        per_line.groupBy("capture_file")
        .agg(F.count("*").alias("lines"),
             F.count_if("is_data").alias("data_lines"),
             F.count_if("is_event").alias("decoded_events"),
             F.count_if("is_comment").alias("comment_lines"),
             F.max("is_crlf").alias("crlf"),
             F.min("offset").alias("first_offset"),
             F.max("offset").alias("last_offset"),
             F.min("landed_at").alias("landed_at"))
        .select("capture_file", "lines", "data_lines", "decoded_events",
                (F.col("data_lines") - F.col("decoded_events")).alias("junk_lines"),
                "comment_lines", "crlf", "first_offset", "last_offset", "landed_at")
        .orderBy("capture_file")
    )


def encode_frames(raw: DataFrame) -> DataFrame:
    """Raw log rows as replayable frames: ``event_offset`` and the frame text.

    The envelope is written by ``to_json`` over a struct whose payload is the
    stored JSON parsed to a variant, so it is embedded as an object and not
    as a quoted string; NULL fields are written as ``null``.  An object
    with a repeated key is no variant; its text is put in the place of the ``null``.
    """
    envelope = F.to_json(
        F.struct(F.col("event_offset").alias("offset"), "event_id", "event_type", "ts",
                 "partition_key", F.try_parse_json("payload").alias("payload")),
        IMAGE_OPTIONS)
    text = F.get_json_object("payload", "$")
    by_text = F.try_parse_json("payload").isNull() & text.isNotNull()
    envelope = F.when(by_text, F.concat(F.regexp_replace(envelope, r"null\}\z", ""), text, F.lit("}"))).otherwise(envelope)
    frame = F.concat(F.lit("id: "), F.col("event_offset").cast("string"), F.lit("\n"),
                     F.lit("event: "), F.col("event_type"), F.lit("\n"),
                     F.lit(DATA_PREFIX), envelope, F.lit("\n\n"))
    return raw.select("event_offset", frame.alias("frame"))


def write_frames(frames: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write frames as text files whose names and lines run in offset order.

    A range partitioning on the offset gives each file a contiguous offset
    range; file part numbers follow the ranges.
    """
    n = partitions or max(1, frames.rdd.getNumPartitions())
    (frames.repartitionByRange(n, "event_offset").sortWithinPartitions("event_offset")
     .select(F.regexp_replace("frame", r"\n\z", "").alias("value"))
     .write.mode("overwrite").text(path))


MAX_PAGE = 5000


def events_page(raw: DataFrame, since: int = 0, limit: int = 1000) -> DataFrame:
    """The ``limit`` events after offset ``since``, with the offset to continue from.

    A top-k on the offset (planned as TakeOrderedAndProject); ``next_since``
    is the largest offset of the page and repeats on every row.
    """
    if since < 0:
        raise ValueError("since must be at least 0")
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")
    page = (raw.where(F.col("event_offset") > since).orderBy("event_offset").limit(limit)
            .select(F.col("event_offset").alias("offset"), "event_id", "event_type", "ts",
                    "partition_key", "payload"))
    return page.withColumn("next_since", F.max("offset").over(_whole()))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)


CAPTURE_FILE_SUMMARY_SQL = """
WITH l AS (
  SELECT capture_file, line_no, line, landed_at, regexp_replace(line, '\r$', '') AS clean,
         substr(regexp_replace(line, '\r$', ''), 7) AS body
  FROM sse_capture),
k AS (
  SELECT *, starts_with(clean, 'data: ') AND json_valid(body)
            AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
            AND (CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                      THEN len(json_keys(body)) END) > 0 AS is_event
  FROM l),
f AS (
  SELECT capture_file, line_no,
         bool_or(starts_with(clean, 'data:')) AS is_data,
         bool_or(is_event) AS is_event,
         bool_or(starts_with(clean, ':')) AS is_comment,
         bool_or(ends_with(line, chr(13))) AS is_crlf,
         max(CASE WHEN is_event AND json_type(body, '$.offset') IN ('UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(body, '$.offset') AS BIGINT) END) AS "offset",
         min(landed_at) AS landed_at
  FROM k GROUP BY 1, 2)
SELECT capture_file, count(*) AS lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_event) AS decoded_events,
       count(*) FILTER (WHERE is_data) - count(*) FILTER (WHERE is_event) AS junk_lines,
       count(*) FILTER (WHERE is_comment) AS comment_lines,
       bool_or(is_crlf) AS crlf, min("offset") AS first_offset, max("offset") AS last_offset,
       min(landed_at) AS landed_at
FROM f GROUP BY 1
"""

EVENTS_PAGE_SQL = """
WITH p AS (SELECT event_offset AS "offset", event_id, event_type, ts, partition_key, payload
           FROM events_raw WHERE event_offset > 0 ORDER BY event_offset LIMIT 1000)
SELECT *, max("offset") OVER () AS next_since FROM p
"""
