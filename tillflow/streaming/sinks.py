"""A keyed upsert table fed by ``foreachBatch``.

A streaming aggregation in update mode emits, per micro-batch, the groups
whose value changed.  The sink writes them to ``batch_id=N`` in overwrite
mode (a retried batch replaces its own rows), and readers take the newest
row per key.  Together with the query checkpoint this gives an exactly-once
keyed table on plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedUpsertTable:
    """Newest value per key across micro-batches, stored as Parquet under ``path``."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: store this batch's changed keys."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key, the row of the highest batch id."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(full).parquet(self.path)
        values = [c for c in self.schema.names if c not in self.keys]
        latest = F.max_by(F.struct(*values), "batch_id")
        return (rows.groupBy(*self.keys).agg(latest.alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def initialise(self, spark: SparkSession) -> None:
        """Create the (empty) table so it can be read before the first batch."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        spark.createDataFrame([], full).write.mode("ignore").partitionBy("batch_id").parquet(self.path)
