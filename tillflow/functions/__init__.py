"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tillflow.functions.time import daypart, utc_hour, utc_trunc
from tillflow.functions.values import (
    is_uuid, lower_uuid, parse_int, parse_money, parse_timestamp, is_json_object,
)
from tillflow.functions.images import row_image

__all__ = [
    "daypart", "utc_hour", "utc_trunc", "is_uuid", "lower_uuid", "parse_int",
    "parse_money", "parse_timestamp", "is_json_object", "row_image",
]
