"""Declared schemas of the stored tables, the event envelope and payloads.

Tables are read with these schemas rather than inferred ones, so a scan reads
only the columns a job selects and types never drift between files.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

EVENTS_RAW = T.StructType([
    T.StructField("event_offset", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("ingested_by", T.StringType()),
])

SSE_CAPTURE = T.StructType([
    T.StructField("capture_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("visit_id", T.StringType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("location_code", T.StringType()),
    T.StructField("subtotal", MONEY),
    T.StructField("tax", MONEY),
    T.StructField("tip", MONEY),
    T.StructField("total", MONEY),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("menu_item_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("qty", T.IntegerType()),
    T.StructField("extended_price", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("auth_code", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

FEEDBACK = T.StructType([
    T.StructField("feedback_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("nps", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("old_values", T.StringType()),
    T.StructField("new_values", T.StringType()),
    T.StructField("details", T.StringType()),
])

# Tables that only some deployments have: the capture in smaller files, and a reporting copy of the orders.
OPTIONAL_TABLES = {"sse_segments": SSE_CAPTURE, "orders_replica": ORDERS}

# Stored table name -> schema.  The file of table NAME is NAME.parquet.
TABLES = {
    "events_raw": EVENTS_RAW,
    "sse_capture": SSE_CAPTURE,
    "dining_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "feedback": FEEDBACK,
    "audit_log": AUDIT_LOG,
}

# The stream envelope.  ``ts`` and ``payload`` are read as text and parsed
# afterwards: ``ts`` carries an ISO-8601 offset, ``payload`` is kept as JSON.
ENVELOPE = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# The envelope with its text fields as variants, so a field of another JSON
# type (a number where text belongs) can be told apart and read as NULL.
ENVELOPE_TYPED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("event_id", T.VariantType()),
    T.StructField("event_type", T.VariantType()),
    T.StructField("ts", T.VariantType()),
    T.StructField("partition_key", T.VariantType()),
    T.StructField("payload", T.StringType()),
])

# Payload fields per known event type.  Every field is read as text so a
# missing value can be told from one that does not cast.
PAYLOAD_FIELDS = {
    "order_created": ["order_id", "visit_id", "service_type", "order_ts", "location_code"],
    "order_item_added": ["order_item_id", "order_id", "menu_item_id", "category", "item_name",
                         "unit_price", "qty", "extended_price"],
    "payment_captured": ["payment_id", "order_id", "method", "provider", "amount", "auth_code",
                         "subtotal", "tax", "tip", "total", "location_code"],
    "feedback_submitted": ["feedback_id", "order_id", "customer_id", "rating", "nps", "comment",
                           "created_ts"],
}

ALL_PAYLOAD_FIELDS = sorted({f for fields in PAYLOAD_FIELDS.values() for f in fields})

PAYLOAD_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in ALL_PAYLOAD_FIELDS])

# Event type -> the entity table it feeds.  Other types reach only the raw log.
TARGET_TABLE = {
    "order_created": "orders",
    "order_item_added": "order_items",
    "payment_captured": "payments",
    "feedback_submitted": "feedback",
}

# Entity key of each known event type.
ENTITY_KEY = {
    "order_created": "order_id",
    "order_item_added": "order_item_id",
    "payment_captured": "payment_id",
    "feedback_submitted": "feedback_id",
}

SERVICE_TYPES = ["dine_in", "takeout", "delivery"]

ORDERS_TABLE = "analytics.orders"
PAYMENTS_TABLE = "analytics.payments"
