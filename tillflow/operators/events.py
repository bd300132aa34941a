"""Event payloads: typed extraction, validation rules and keyed deduplication.

Payloads are schemaless JSON.  They are parsed once with ``from_json`` into a
struct of text fields, then each field is cast with ``try_cast`` so a missing
value (``<field>_missing``) is told apart from one that does not cast
(``<field>_invalid``) or breaks a CHECK rule.  Every rule is a column
expression, so validation runs inside generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.values import (
    is_json_object, is_uuid, lower_uuid, parse_int, parse_money, parse_timestamp,
)
from tillflow.schemas import ENTITY_KEY, PAYLOAD_TEXT, SERVICE_TYPES

KNOWN_TYPES = list(ENTITY_KEY)

_REQUIRED_IDS = {
    "order_created": ["order_id"],
    "order_item_added": ["order_item_id", "order_id"],
    "payment_captured": ["payment_id", "order_id"],
    "feedback_submitted": ["feedback_id"],
}
_OPTIONAL_IDS = {
    "order_created": ["visit_id"],
    "order_item_added": ["menu_item_id"],
    "payment_captured": [],
    "feedback_submitted": ["order_id", "customer_id"],
}
_REQUIRED_TEXT = {
    "order_created": ["location_code"],
    "order_item_added": ["category", "item_name"],
    "payment_captured": ["method"],
    "feedback_submitted": [],
}


def with_payload(events: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``p``, the payload parsed into text fields, and ``payload_is_object``."""
    return (events.withColumn("payload_is_object", is_json_object(F.col(payload_col)))
            .withColumn("p", F.from_json(F.col(payload_col), PAYLOAD_TEXT)))


def with_typed_payload(events: DataFrame, payload_col: str = "payload") -> DataFrame:
    """:func:`with_payload` plus the typed ``f_*`` payload columns, each parsed once."""
    return with_payload(events, payload_col).select("*", *typed_fields())


def _f(name: str) -> Column:
    return F.col("p").getField(name)


def _when(cond: Column, reason: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))


def _typed(name: str) -> Column:
    return F.col(f"f_{name}")


def _type_rules(etype: str) -> list[Column]:
    """Rules of one event type over the raw text ``p.*`` and the typed ``f_*`` columns.

    A value present as text whose typed column is NULL did not cast.
    """
    def bad_cast(name):
        return _f(name).isNotNull() & _typed(name).isNull()

    rules: list[Column] = []
    for f in _REQUIRED_IDS[etype]:
        rules += [_when(_f(f).isNull(), f"{f}_missing"), _when(bad_cast(f), f"{f}_not_uuid")]
    for f in _OPTIONAL_IDS[etype]:
        rules.append(_when(bad_cast(f), f"{f}_not_uuid"))
    for f in _REQUIRED_TEXT[etype]:
        rules.append(_when(_f(f).isNull(), f"{f}_missing"))
    if etype == "order_created":
        rules += [_when(_f("service_type").isNull(), "service_type_missing"),
                  _when(~_f("service_type").isin(*SERVICE_TYPES), "service_type_invalid"),
                  _when(_f("order_ts").isNull(), "order_ts_missing"),
                  _when(bad_cast("order_ts"), "order_ts_invalid")]
    elif etype == "order_item_added":
        rules += _money_rules("unit_price", required=True, positive=True)
        rules += _money_rules("extended_price", required=True, positive=False)
        rules += [_when(_f("qty").isNull(), "qty_missing"),
                  _when(bad_cast("qty"), "qty_invalid"),
                  _when(_typed("qty") <= 0, "qty_not_positive")]
    elif etype == "payment_captured":
        rules += _money_rules("amount", required=True, positive=True)
        for m in ("subtotal", "tax", "tip", "total"):
            rules += _money_rules(m, required=False, positive=None)
    elif etype == "feedback_submitted":
        rules += [_when(_f("created_ts").isNull(), "created_ts_missing"),
                  _when(bad_cast("created_ts"), "created_ts_invalid")]
        for name, lo, hi in (("rating", 1, 5), ("nps", 0, 10)):
            rules += [_when(bad_cast(name), f"{name}_invalid"),
                      _when(~_typed(name).between(lo, hi), f"{name}_out_of_range")]
    return rules


def _money_rules(name: str, required: bool, positive: bool | None) -> list[Column]:
    v = _typed(name)
    rules = [_when(_f(name).isNotNull() & v.isNull(), f"{name}_invalid")]
    if required:
        rules.append(_when(_f(name).isNull(), f"{name}_missing"))
    if positive is True:
        rules.append(_when(v <= 0, f"{name}_not_positive"))
    elif positive is False:
        rules.append(_when(v < 0, f"{name}_negative"))
    return rules


def payload_reasons(event_type: Column | None = None, payload_col: str = "payload") -> Column:
    """Array of broken payload rules for the four known event types.

    Needs the columns added by :func:`with_typed_payload`.  Unknown types give an
    empty array; a payload that is missing or not a JSON object gives only
    ``payload_missing`` or ``payload_not_object``.
    """
    et = F.col("event_type") if event_type is None else event_type
    typed = None
    for etype in KNOWN_TYPES:
        arr = F.array(*_type_rules(etype))
        typed = F.when(et == etype, arr) if typed is None else typed.when(et == etype, arr)
    shape = (F.when(F.col(payload_col).isNull(), F.array(F.lit("payload_missing")))
             .when(~F.col("payload_is_object"), F.array(F.lit("payload_not_object"))))
    reasons = F.when(et.isin(*KNOWN_TYPES), F.coalesce(shape, typed))
    return F.coalesce(F.array_distinct(F.array_compact(reasons)), F.array().cast("array<string>"))


def typed_fields() -> list[Column]:
    """Typed payload columns (prefixed ``f_``) as the entity tables store them."""
    return [
        lower_uuid(_f("order_id")).alias("f_order_id"),
        lower_uuid(_f("visit_id")).alias("f_visit_id"),
        _f("service_type").alias("f_service_type"),
        parse_timestamp(_f("order_ts")).alias("f_order_ts"),
        _f("location_code").alias("f_location_code"),
        lower_uuid(_f("order_item_id")).alias("f_order_item_id"),
        lower_uuid(_f("menu_item_id")).alias("f_menu_item_id"),
        _f("category").alias("f_category"),
        _f("item_name").alias("f_item_name"),
        parse_money(_f("unit_price")).alias("f_unit_price"),
        parse_int(_f("qty")).alias("f_qty"),
        parse_money(_f("extended_price")).alias("f_extended_price"),
        lower_uuid(_f("payment_id")).alias("f_payment_id"),
        _f("method").alias("f_method"),
        _f("provider").alias("f_provider"),
        parse_money(_f("amount")).alias("f_amount"),
        _f("auth_code").alias("f_auth_code"),
        parse_money(_f("subtotal")).alias("f_subtotal"),
        parse_money(_f("tax")).alias("f_tax"),
        parse_money(_f("tip")).alias("f_tip"),
        parse_money(_f("total")).alias("f_total"),
        lower_uuid(_f("feedback_id")).alias("f_feedback_id"),
        lower_uuid(_f("customer_id")).alias("f_customer_id"),
        parse_int(_f("rating")).alias("f_rating"),
        parse_int(_f("nps")).alias("f_nps"),
        _f("comment").alias("f_comment"),
        parse_timestamp(_f("created_ts")).alias("f_created_ts"),
    ]


def entity_key() -> Column:
    """The lower-cased business key of a known event type's payload."""
    expr = None
    for etype, key in ENTITY_KEY.items():
        cond = F.col("event_type") == etype
        val = F.lower(_f(key))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def keep_if(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, evaluated on ``df``'s computed columns.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, inlining the expression (here the payload parse and
    every rule) into the filter, so it runs twice per row.  Expressing the
    filter as the explode of a one-element array filtered by ``cond`` keeps
    it above that projection: the rules run once and the filter reads them.
    """
    keep = F.filter(F.array(F.lit(True)), lambda _: F.coalesce(cond, F.lit(False)))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def raw_payload_violations(raw: DataFrame) -> DataFrame:
    """Raw events of known types whose payload breaks the entity tables' rules."""
    checked = (with_typed_payload(raw.where(F.col("event_type").isin(*KNOWN_TYPES)))
               .select("event_offset", "event_type", payload_reasons().alias("reasons")))
    return keep_if(checked, F.size("reasons") > 0)


def duplicate_entity_events(raw: DataFrame) -> DataFrame:
    """Business keys carried by more than one raw event, and the event first-wins keeps.

    Distinct payloads are counted over the payload parsed and written back
    with its keys sorted, so key order and number spelling do not matter.
    """
    keyed = keep_if(with_payload(raw.where(F.col("event_type").isin(*KNOWN_TYPES)))
                    .withColumn("entity_key", entity_key()),
                    F.col("entity_key").isNotNull())
    keyed = keyed.withColumn("_canon", F.to_json(F.try_parse_json("payload")))
    return (keyed.groupBy("event_type", "entity_key")
            .agg(F.count("*").alias("events"),
                 F.min("event_offset").alias("first_offset"),
                 F.max("event_offset").alias("last_offset"),
                 F.min_by("event_id", "event_offset").alias("kept_event_id"),
                 F.count_distinct(F.coalesce("_canon", "payload")).alias("distinct_payloads"))
            .where(F.col("events") >= 2))


def payment_recaptures(raw: DataFrame) -> DataFrame:
    """Payment ids captured more than once: first stored amount, last money written."""
    money = ["amount", "subtotal", "tax", "tip", "total"]
    pays = keep_if(with_payload(raw.where(F.col("event_type") == "payment_captured"))
                   .withColumn("_pid", F.lower(_f("payment_id"))),
                   F.col("_pid").isNotNull())
    row = F.struct(F.lower(_f("order_id")).alias("order_id"),
                   *[parse_money(_f(m)).alias(m) for m in money],
                   *[_f(m).isNotNull().alias(f"has_{m}") for m in money])
    per = (pays.groupBy("_pid")
           .agg(F.count("*").alias("captures"), F.min_by(row, "event_offset").alias("_f"),
                F.max_by(row, "event_offset").alias("_l"))
           .where(F.col("captures") >= 2))
    changed = None
    for m in money:
        d = (~F.col(f"_f.{m}").eqNullSafe(F.col(f"_l.{m}"))) | \
            (F.col(f"_f.has_{m}") != F.col(f"_l.has_{m}"))
        changed = d if changed is None else changed | d
    return per.select(F.col("_pid").alias("payment_id"), F.col("_f.order_id").alias("order_id"),
                      "captures", F.col("_f.amount").alias("first_amount"),
                      F.col("_l.amount").alias("last_amount"), F.col("_l.total").alias("last_total"),
                      F.col("_l.tip").alias("last_tip"), changed.alias("changed"))


PAYMENT_RECAPTURES_SQL = """
WITH q AS (
  SELECT event_offset, lower(json_extract_string(payload, '$.payment_id')) AS pid, payload
  FROM events_raw
  WHERE event_type = 'payment_captured' AND json_valid(payload)
    AND json_extract_string(payload, '$.payment_id') IS NOT NULL),
g AS (
  SELECT pid, count(*) AS captures,
         arg_min({'p': payload}, event_offset).p AS fp, arg_max({'p': payload}, event_offset).p AS lp
  FROM q GROUP BY pid HAVING count(*) >= 2)
SELECT pid AS payment_id, lower(json_extract_string(fp, '$.order_id')) AS order_id, captures,
       TRY_CAST(json_extract_string(fp, '$.amount') AS DECIMAL(10,2)) AS first_amount,
       TRY_CAST(json_extract_string(lp, '$.amount') AS DECIMAL(10,2)) AS last_amount,
       TRY_CAST(json_extract_string(lp, '$.total') AS DECIMAL(10,2)) AS last_total,
       TRY_CAST(json_extract_string(lp, '$.tip') AS DECIMAL(10,2)) AS last_tip,
       list_bool_or([
         TRY_CAST(json_extract_string(fp, '$.' || f) AS DECIMAL(10,2))
           IS DISTINCT FROM TRY_CAST(json_extract_string(lp, '$.' || f) AS DECIMAL(10,2))
         OR (json_extract_string(fp, '$.' || f) IS NULL) <> (json_extract_string(lp, '$.' || f) IS NULL)
         FOR f IN ['amount', 'subtotal', 'tax', 'tip', 'total']]) AS changed
FROM g
"""
