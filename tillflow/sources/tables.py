"""Reading and writing the stored tables as Parquet with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import OPTIONAL_TABLES, TABLES


def table_path(root: str, name: str) -> str:
    """Location of stored table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema.

    A declared schema means no inference pass over the files, and Catalyst
    prunes the scan to the columns a job uses and pushes filters into it.
    """
    return spark.read.schema((TABLES | OPTIONAL_TABLES)[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Several stored tables keyed by name (all of them by default)."""
    return {n: read_table(spark, root, n) for n in (names or TABLES)}
