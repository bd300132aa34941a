"""Intermediate tables and connected components for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.session import new_work_dir, remove_work_dir

FILTER_ROWS = 1 << 18       # most rows of a broadcast key filter, of 64 bits each


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder shared by all executors and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what led here,
    and the planner sees the true size of the table.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def forget(*tables: DataFrame) -> None:
    """Remove the folders of :func:`stored` tables that nothing will read any more."""
    for table in tables:
        remove_work_dir(table.sparkSession, table.stored_at)


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``on`` columns may be among ``keys``, and those whose surely are not.

    For joins of long texts with few keys: only the first part needs the join, so the
    other texts are not shuffled.  ``keys`` are broadcast as a bitmap of their hashes, which has
    a bounded size: with very many keys more rows than needed land in the first part.
    ``keys`` should be a stored table, since the join reads it again.
    """
    key = F.xxhash64(*on)
    word, bit = F.pmod(key, F.lit(FILTER_ROWS)), F.shiftrightunsigned(key, 58)
    bitmap = F.broadcast(keys.select(word.alias("__word"), bit.cast("int").alias("__bit"))
                         .groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    hit = (word == F.col("__word")) & (F.getbit("__bits", bit.cast("int")) == 1)
    return rows.join(bitmap, hit, "left_semi"), rows.join(bitmap, hit, "left_anti")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component`` for every node that occurs in a link.  Alternates the
    large-star and small-star steps until the links no longer change: each step
    points a node's neighbours at its smallest neighbour, so a component of any
    shape becomes a star in about as many passes as the logarithm of its size.
    Minima are combined before the shuffle and joined back, so no task holds all
    the neighbours of one node.
    """
    def hooked(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        return edges.join(least.withColumn("m", F.least("u", "m")), "u")

    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hooked(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        small = hooked(large)
        last, edges = edges, stored(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(small.select("u", F.col("m").alias("v"))).where("u > v").distinct(), "links")
        forget(last)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
