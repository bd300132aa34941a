"""UTC time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "minute": 60 * 1_000_000,
    "hour": 3600 * 1_000_000,
    "day": 86400 * 1_000_000,
}


def utc_trunc(unit: str, col: Column | str) -> Column:
    """``col`` truncated to the start of its UTC minute, hour or day.

    Integer arithmetic on epoch microseconds, so the bucket is the same
    whatever ``spark.sql.session.timeZone`` says and stays in generated code.
    """
    step = F.lit(_UNIT_MICROS[unit])
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(col: Column | str) -> Column:
    """The UTC date of ``col``."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(F.floor(micros / F.lit(_UNIT_MICROS["day"])).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """Hour of day (0-23) of ``col`` in UTC."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.pmod(F.floor(micros / F.lit(3600 * 1_000_000)), F.lit(24)).cast("int")


# Daypart of a UTC hour: 6-10 morning, 11-14 midday, 17-22 evening, else other.
DAYPARTS = [("morning", 6, 10), ("midday", 11, 14), ("evening", 17, 22)]
OTHER_DAYPART = "other"


def daypart(col: Column | str) -> Column:
    """Daypart label of the UTC hour of ``col``."""
    hour = utc_hour(col)
    expr = None
    for name, lo, hi in DAYPARTS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_DAYPART))
