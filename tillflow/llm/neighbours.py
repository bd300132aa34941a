"""Nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a sample turn each vector into a code of signs.  A code is cut into
substrings, and each is indexed.  If two codes differ in at most ``r`` of their bits, then
in at least one of ``m`` substrings they differ in at most ``r / m``, so probing every
substring within that distance retrieves all codes within ``r``.  What is retrieved is
ranked by the distance of the vectors themselves.

Queries and vectors are split into blocks of bounded size and each pair of blocks is one
group of work, so neither side has to fit into a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SAMPLE = 4000
ROTATIONS = 4           # codes have so many bits a dimension
SUBSTRING = 16          # bits
VECTORS, QUERIES = 16384, 2048      # in a block, about
NEAREST = 10


@dataclass
class CodeModel:
    """Centre, rotations, and the Hamming radius that holds nearly all near neighbours of the sample."""
    centre: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        signs = (vectors - self.centre) @ self.rotations > 0
        signs = np.pad(signs, ((0, 0), (0, -signs.shape[1] % SUBSTRING)))
        return np.packbits(signs, axis=1).view(np.uint16)


def fit_codes(sample: np.ndarray, nearest: int = NEAREST, share: float = 0.98, seed: int = 0) -> CodeModel:
    """Learn rotations whose signs lose the least of the sample, and the radius that finds ``share`` of its neighbours.

    Neighbours within a sample are farther apart than among all vectors, so the radius errs on the wide side.
    """
    rng, size = np.random.default_rng(seed), sample.shape[1]
    centre = sample.mean(axis=0)
    moved = sample - centre
    made = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(20):
            u, _, v = np.linalg.svd(np.sign(moved @ turn).T @ moved)
            turn = (u @ v).T
        made.append(turn)
    model = CodeModel(centre, np.concatenate(made, axis=1))
    codes = model.codes(sample)
    apart = []
    for i in range(min(len(sample), 300)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[:min(nearest, len(sample) - 1)]
        apart.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    found = np.concatenate(apart) if apart else np.zeros(0)
    model.radius = int(np.quantile(found, share)) if len(found) else codes.shape[1] * SUBSTRING
    return model


class SubstringIndex:
    """The codes of a block, listed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.lists = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.lists.append((values, first, np.diff(np.append(first, len(part))), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All places whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for part, (values, first, size, order) in zip(code, self.lists):
            probed = np.repeat(np.bitwise_count(values ^ part) <= radius // len(code), size)
            found[order[probed]] = True
        at = np.flatnonzero(found)
        return at[np.bitwise_count(self.codes[at] ^ code).sum(axis=1) <= radius]


def _search(model, nearest: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            asked, held = (t["vec_id"].to_numpy() for t in (queries, vectors))
            q, v = (np.stack(t["vector"].to_numpy()).astype(np.float64) for t in (queries, vectors))
            index = SubstringIndex(model.value.codes(v))
            for i, code in enumerate(model.value.codes(q)):
                at = index.within(code, model.value.radius)
                at = at[held[at] != asked[i]]
                if len(at) < nearest:       # too few so near: the block's nearest codes, however far
                    apart = np.bitwise_count(index.codes ^ code).sum(axis=1, dtype=np.int64)
                    apart[held == asked[i]] = 1 << 40
                    at = np.argsort(apart, kind="stable")[:8 * nearest]
                    at = at[held[at] != asked[i]]
                distance = np.sqrt(((v[at] - q[i]) ** 2).sum(axis=1))
                best = np.lexsort((held[at], distance))[:nearest]
                out.append((np.full(len(best), asked[i]), held[at][best], distance[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))
    return run


def nearest_neighbours(embeddings: DataFrame, queries: Column, nearest: int = NEAREST, sample: int = SAMPLE) -> DataFrame:
    """The nearest vectors of each row for which ``queries`` holds, by Euclidean distance.

    Needs ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the distance), ties by the smaller ``vec_id``.  The codes are learned on at most
    ``sample`` vectors, all are indexed.  Vectors that are null, zero, not finite, or of another
    size than most take no part.  Rows that repeat a ``vec_id`` and vector count once.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    fine = (F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), queries.alias("asked"))
            .where(F.coalesce(fine, F.lit(False))))
    schema = "query_id long, rank int, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], schema)
    count = sizes[0]["count"]
    rows = rows.where(F.size("vector") == sizes[0]["size"]).dropDuplicates(["vec_id", "vector"])
    learned = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    model = spark.sparkContext.broadcast(fit_codes(np.stack(learned["vector"].to_numpy()), nearest))
    asked = rows.where("asked")
    blocks, groups = -(-count // VECTORS), -(-asked.count() // QUERIES)
    if not groups:
        return spark.createDataFrame([], schema)
    one = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    two = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    left = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), two.alias("group"), "vec_id", "vector")
    right = rows.select(one.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "vector")
    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(
        _search(model, nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
