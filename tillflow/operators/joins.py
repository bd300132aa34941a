"""Join helpers that keep NULL keys from piling onto one shuffle partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prefix of stand-in keys for NULL; no real key (ids, codes) starts with a control character.
_NO_KEY = "\u0000"


def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on the string column ``key``.

    A NULL key never matches, yet in a shuffle join every NULL-key row hashes
    to the same partition; when many rows have no key (events without an
    order, say) that one task would do their work alone.  Each NULL is
    replaced by a distinct stand-in that matches nothing, which spreads those
    rows over all partitions in a single plan (no second branch re-reading the
    input).
    """
    stand_in = F.concat(F.lit(_NO_KEY), F.monotonically_increasing_id().cast("string"))
    salted = left.withColumn("_join_key", F.coalesce(F.col(key), stand_in))
    return (salted.join(right.withColumnRenamed(key, "_join_key"), "_join_key", "left")
            .drop("_join_key"))
