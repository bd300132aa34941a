"""Replay the stored raw event log into empty entity tables and a change log.

The replay follows the write rules of the ingest, restated over the whole log
at once instead of row by row:

* an order is created by its lowest-offset valid ``order_created`` event;
* a line, payment or named feedback needs its order created at a lower offset;
* the first (lowest-offset) event per business key wins;
* an order's money comes from its highest-offset valid payment event after
  the creation, fields missing from that payload writing NULL.

Each rule is a join on ``order_id`` followed by a ``min_by``/``max_by``
aggregate, so the plan shuffles by order id and never sorts a whole key group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.images import ORDER_IMAGE_FIELDS, PAYMENT_IMAGE_FIELDS, row_image
from tillflow.operators.events import keep_if, payload_reasons, with_typed_payload
from tillflow.schemas import ORDERS_TABLE, PAYMENTS_TABLE
from tillflow.session import new_work_dir

MONEY = ["subtotal", "tax", "tip", "total"]


ALL_TYPES = ("order_created", "order_item_added", "payment_captured", "feedback_submitted")


def valid_events(raw: DataFrame, types: tuple[str, ...] = ALL_TYPES) -> DataFrame:
    """Raw rows of ``types`` whose payload passes every rule, with typed ``f_`` fields.

    The type filter reaches the Parquet scan, so only the needed events are parsed.
    """
    typed = with_typed_payload(raw.where(F.col("event_type").isin(*types)))
    checked = typed.withColumn("_reasons", payload_reasons())
    return (keep_if(checked, F.size("_reasons") == 0)
            .select("event_offset", "event_id", "event_type", "ingested_at", "ingested_by",
                    *[c for c in typed.columns if c.startswith("f_")]))


def _creations(valid: DataFrame) -> DataFrame:
    """Per order id, the lowest-offset valid creation event and its attributes."""
    row = F.struct("event_offset", "f_visit_id", "f_service_type", "f_order_ts",
                   "f_location_code", "ingested_at", "ingested_by")
    return (valid.where(F.col("event_type") == "order_created")
            .groupBy(F.col("f_order_id").alias("order_id"))
            .agg(F.min_by(row, "event_offset").alias("_c"))
            .select("order_id", F.col("_c.event_offset").alias("created_offset"),
                    F.col("_c.f_visit_id").alias("visit_id"),
                    F.col("_c.f_service_type").alias("service_type"),
                    F.col("_c.f_order_ts").alias("order_ts"),
                    F.col("_c.f_location_code").alias("location_code"),
                    F.col("_c.ingested_at").alias("created_at"),
                    F.col("_c.ingested_by").alias("created_by")))


def _after_creation(valid: DataFrame, event_type: str, creations: DataFrame) -> DataFrame:
    """Valid events of one type whose order was created at a lower offset."""
    return (valid.where(F.col("event_type") == event_type)
            .join(creations.select(F.col("order_id").alias("f_order_id"), "created_offset"),
                  "f_order_id")
            .where(F.col("event_offset") > F.col("created_offset")))


def rebuild_orders(raw: DataFrame) -> DataFrame:
    """The orders table a replay of ``raw`` builds.

    One aggregate per order id: the lowest-offset creation and the
    highest-offset payment.  That payment sets the money when it came after
    the creation; when it did not, no payment did, since it has the highest
    offset of all.
    """
    valid = valid_events(raw, ("order_created", "payment_captured"))
    is_c = F.col("event_type") == "order_created"
    is_p = F.col("event_type") == "payment_captured"
    creation = F.struct("event_offset", "f_visit_id", "f_service_type", "f_order_ts",
                        "f_location_code", "ingested_at")
    payment = F.struct("event_offset", *[F.col(f"f_{m}") for m in MONEY], "ingested_at")
    per = (valid.groupBy(F.col("f_order_id").alias("order_id"))
           .agg(F.min_by(F.when(is_c, creation), F.when(is_c, F.col("event_offset"))).alias("_c"),
                F.max_by(F.when(is_p, payment), F.when(is_p, F.col("event_offset"))).alias("_p"))
           .where(F.col("_c").isNotNull()))
    paid = F.col("_p.event_offset") > F.col("_c.event_offset")
    return per.select(
        "order_id", F.col("_c.f_visit_id").alias("visit_id"),
        F.col("_c.f_service_type").alias("service_type"), F.col("_c.f_order_ts").alias("order_ts"),
        F.col("_c.f_location_code").alias("location_code"),
        *[F.when(paid, F.col(f"_p.f_{m}")).alias(m) for m in MONEY],
        F.col("_c.ingested_at").alias("created_at"),
        F.when(paid, F.col("_p.ingested_at")).otherwise(F.col("_c.ingested_at")).alias("updated_at"))


def rebuild_items(raw: DataFrame) -> DataFrame:
    """Order lines of a replay: first valid event per line id, order created earlier."""
    items = _after_creation(valid_events(raw, ("order_item_added",)), "order_item_added",
                            _creations(valid_events(raw, ("order_created",))))
    row = F.struct(F.col("f_order_id").alias("order_id"), F.col("f_menu_item_id").alias("menu_item_id"),
                   F.col("f_category").alias("category"), F.col("f_item_name").alias("item_name"),
                   F.col("f_unit_price").alias("unit_price"), F.col("f_qty").alias("qty"),
                   F.col("f_extended_price").alias("extended_price"),
                   F.col("ingested_at").alias("created_at"))
    return (items.groupBy(F.col("f_order_item_id").alias("order_item_id"))
            .agg(F.min_by(row, "event_offset").alias("_w"))
            .select("order_item_id", "_w.*"))


def _winning_payments(valid: DataFrame, creations: DataFrame) -> DataFrame:
    pays = _after_creation(valid, "payment_captured", creations)
    row = F.struct(F.col("f_order_id").alias("order_id"), F.col("f_method").alias("method"),
                   F.col("f_provider").alias("provider"), F.col("f_amount").alias("amount"),
                   F.col("f_auth_code").alias("auth_code"),
                   F.col("ingested_at").alias("processed_at"),
                   F.col("event_offset").alias("_offset"), F.col("ingested_by").alias("_by"))
    return (pays.groupBy(F.col("f_payment_id").alias("payment_id"))
            .agg(F.min_by(row, "event_offset").alias("_w"))
            .select("payment_id", "_w.*"))


def rebuild_payments(raw: DataFrame) -> DataFrame:
    """Payments of a replay: first valid event per payment id, order created earlier."""
    return _winning_payments(valid_events(raw, ("payment_captured",)),
                             _creations(valid_events(raw, ("order_created",)))).drop("_offset", "_by")


def rebuild_feedback(raw: DataFrame) -> DataFrame:
    """Feedback of a replay: first valid event per feedback id; a named order must exist earlier."""
    creations = _creations(valid_events(raw, ("order_created",))).select(
        F.col("order_id").alias("f_order_id"), "created_offset")
    fb = valid_events(raw, ("feedback_submitted",))
    named = (fb.where(F.col("f_order_id").isNotNull()).join(creations, "f_order_id")
             .where(F.col("event_offset") > F.col("created_offset")).drop("created_offset"))
    kept = named.unionByName(fb.where(F.col("f_order_id").isNull()))
    row = F.struct(F.col("f_order_id").alias("order_id"), F.col("f_customer_id").alias("customer_id"),
                   F.col("f_rating").alias("rating"), F.col("f_nps").alias("nps"),
                   F.col("f_comment").alias("comment"), F.col("f_created_ts").alias("created_ts"),
                   F.col("ingested_at").alias("processed_at"))
    return (kept.groupBy(F.col("f_feedback_id").alias("feedback_id"))
            .agg(F.min_by(row, "event_offset").alias("_w"))
            .select("feedback_id", "_w.*"))


# Step of a change within one event: order insert, order update, payment insert.
STEP_INSERT_ORDER, STEP_UPDATE_ORDER, STEP_INSERT_PAYMENT = 0, 1, 2
STEPS = 3


def _audit_rows(df: DataFrame, operation: str, table: str, image) -> DataFrame:
    return df.select(
        (F.col("_offset") * STEPS + F.col("_step")).cast("bigint").alias("id"),
        F.col("_ts").alias("timestamp"), F.col("_by").alias("user_name"),
        F.lit(operation).alias("operation"), F.lit(table).alias("table_name"),
        F.col("order_id").alias("record_id"),
        F.lit(None).cast("string").alias("old_values"), image.alias("new_values"),
        F.lit(None).cast("string").alias("details"))


def rebuild_audit(raw: DataFrame) -> DataFrame:
    """Change-log rows of a replay of ``raw``.

    ids are ``offset * 3 + step``: unique and increasing in (offset, step)
    order, computed per row with no global numbering pass.
    """
    # Parsed and checked once: the steps below read this narrow table, not the log.
    path = new_work_dir(raw.sparkSession, "replay")
    events = valid_events(raw, ("order_created", "payment_captured"))
    events.write.parquet(path)
    events = raw.sparkSession.read.schema(events.schema).parquet(path)
    creations = _creations(events.where(F.col("event_type") == "order_created"))
    valid = events.where(F.col("event_type") == "payment_captured")
    inserts = creations.select(
        "order_id", "visit_id", "service_type", "order_ts", "location_code",
        *[F.lit(None).cast("decimal(10,2)").alias(m) for m in MONEY],
        "created_at", F.col("created_at").alias("updated_at"),
        F.col("created_offset").alias("_offset"), F.lit(STEP_INSERT_ORDER).alias("_step"),
        F.col("created_at").alias("_ts"), F.col("created_by").alias("_by"))
    pays = (valid.where(F.col("event_type") == "payment_captured")
            .join(creations.withColumnRenamed("order_id", "f_order_id"), "f_order_id")
            .where(F.col("event_offset") > F.col("created_offset")))
    updates = pays.select(
        F.col("f_order_id").alias("order_id"), "visit_id", "service_type", "order_ts",
        "location_code", *[F.col(f"f_{m}").alias(m) for m in MONEY], "created_at",
        F.col("ingested_at").alias("updated_at"),
        F.col("event_offset").alias("_offset"), F.lit(STEP_UPDATE_ORDER).alias("_step"),
        F.col("ingested_at").alias("_ts"), F.col("ingested_by").alias("_by"))
    payments = _winning_payments(valid, creations).select(
        "payment_id", "order_id", "method", "provider", "amount", "auth_code", "processed_at",
        "_offset", F.lit(STEP_INSERT_PAYMENT).alias("_step"),
        F.col("processed_at").alias("_ts"), "_by")
    return (_audit_rows(inserts, "INSERT", ORDERS_TABLE, row_image(ORDER_IMAGE_FIELDS))
            .unionByName(_audit_rows(updates, "UPDATE", ORDERS_TABLE, row_image(ORDER_IMAGE_FIELDS)))
            .unionByName(_audit_rows(payments, "INSERT", PAYMENTS_TABLE,
                                     row_image(PAYMENT_IMAGE_FIELDS))))


def replay_differences(replayed: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """Orders whose money in a stored copy differs from the ``replayed`` orders, with both totals.

    ``copies`` names the stored copies.  ``differing`` lists the money columns that differ, NULL being
    equal to NULL only.  Orders that one side lacks are left out, as the raw log keeps only recent events.
    """
    money = ["subtotal", "tax", "tip", "total"]
    stored = None
    for name, orders in copies.items():
        copy = orders.select(F.lit(name).alias("stored_in"), "order_id", *money)
        stored = copy if stored is None else stored.unionByName(copy)
    again = replayed.select("order_id", *(F.col(m).alias(f"replayed_{m}") for m in money))
    differing = F.array_compact(F.array(*(F.when(~F.col(m).eqNullSafe(F.col(f"replayed_{m}")), F.lit(m)) for m in money)))
    return (stored.join(again, "order_id").withColumn("differing", differing).where(F.size("differing") > 0)
            .select("stored_in", "order_id", F.col("total").alias("stored_total"), "replayed_total", "differing"))
