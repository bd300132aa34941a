"""Parsing and validation of payload values read as JSON text.

Payload fields are read as strings, so ``15.0`` and ``"15.00"`` both arrive as
text.  These helpers turn them into typed columns with ``try_cast``: a value
that does not cast becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hyphenated UUID, 8-4-4-4-12 hexadecimal digits, in either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# The same, lower-case only, as stored.
LOWER_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# ISO-8601 date and time, optional fraction and zone designator.
ISO_TS_PATTERN = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                  r"(Z|[+-]\d{2}(:?\d{2})?)?\z")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_uuid(col: Column | str, lower_only: bool = False) -> Column:
    """True when the text is a hyphenated UUID (NULL stays NULL)."""
    return _c(col).rlike(LOWER_UUID_PATTERN if lower_only else UUID_PATTERN)


def lower_uuid(col: Column | str) -> Column:
    """The UUID lower-cased, or NULL when the text is not one."""
    c = _c(col)
    return F.when(is_uuid(c), F.lower(c))


def parse_money(col: Column | str) -> Column:
    """Text to ``decimal(10,2)``, rounded half away from zero; NULL if it does not fit."""
    return _try_cast(_c(col), "decimal(10,2)")


def parse_int(col: Column | str) -> Column:
    """Text to ``int``; ``3.0`` is one, ``2.5`` is not and gives NULL."""
    dec = _try_cast(_c(col), "decimal(38,10)")
    return F.when(dec == F.round(dec, 0), _try_cast(dec, "int"))


def parse_timestamp(col: Column | str) -> Column:
    """ISO-8601 text with its offset to a timestamp; NULL when not of that shape."""
    c = _c(col)
    return F.when(F.trim(c).rlike(ISO_TS_PATTERN), _try_cast(F.trim(c), "timestamp"))


def is_json_object(col: Column | str) -> Column:
    """True when the text is a JSON object; false for other JSON or bad text."""
    return F.json_object_keys(_c(col)).isNotNull()


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)
