"""JSON row images for the change log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that write every field (NULLs as null), money with its two decimals
# and timestamps as ISO-8601 with microseconds and a +00:00 offset.
IMAGE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

ORDER_IMAGE_FIELDS = ["order_id", "visit_id", "service_type", "order_ts", "location_code",
                      "subtotal", "tax", "tip", "total", "created_at", "updated_at"]
PAYMENT_IMAGE_FIELDS = ["payment_id", "order_id", "method", "provider", "amount", "auth_code",
                        "processed_at"]


def row_image(fields: list[str]) -> Column:
    """The named columns as one compact JSON object text."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), IMAGE_OPTIONS)
