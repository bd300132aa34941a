"""Consecutive row numbers over a global order, computed without a single-task window.

``row_number()`` over a window with no partition moves every row to one
task.  Instead the rows are range-partitioned on the order columns and
sorted within partitions; each partition counts its rows, a running total
over those counts (one row per partition) gives each partition its first
number, and rows add their position inside the partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_sequence(df: DataFrame, order: list[Column | str], name: str, start: int | Column = 1,
                  partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` with column ``name`` numbering rows start, start+1, ... in ``order``.

    The order columns must identify rows uniquely for the numbering to be
    deterministic.  Returns the numbered frame and the persisted intermediate
    (partition tags are read twice and must agree); unpersist it when done.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count adaptive execution may coalesce small range
    # partitions; the tags are persisted, so both reads see the same layout.
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    tagged = (ranged.sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    bases = counts.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: a bounded table, safe to broadcast.
    numbered = (tagged.join(F.broadcast(bases), "_pid")
                .withColumn(name, (start_col + F.col("_base") + F.col("_mono") - F.col("_first"))
                            .cast("bigint"))
                .drop("_pid", "_mono", "_first", "_base"))
    return numbered, tagged
