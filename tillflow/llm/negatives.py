"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors become integers, so all scores are exact.  Anchors and rows are dealt into blocks of
bounded size, and each pair of blocks is one group of work.  A group multiplies tiles of
anchors and rows by Strassen's recursion, which saves one in eight multiplications a level
and is exact in whole numbers.  Of each tile only small heaps of the best rows stay.  Heaps of
different tiles merge, as the best of all rows are among the best of each tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillflow.llm.tables import stored

SCALE = 256
POSITIVES = NEGATIVES = 5
ANCHORS, ROWS = 2048, 32768     # in a block, about
TILE = 1024                     # rows multiplied at once
LEAF = 16                       # shortest side that is still split
NONE = np.iinfo(np.int64).min + 1


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, by seven products of their quarters; odd sides are padded with zeros."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    (p, q), r = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:p, :q], a[:p, q:], a[p:, :q], a[p:, q:]
    b11, b12, b21, b22 = b[:q, :r], b[:q, r:], b[q:, :r], b[q:, r:]
    m1, m2, m3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    m4, m5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    m6, m7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:n, :m]


class Heaps:
    """For each of some rows the best few (score, id): the highest score first, then the smallest id."""

    def __init__(self, rows: int, keep: int):
        self.scores, self.ids = np.full((rows, keep), NONE), np.full((rows, keep), np.iinfo(np.int64).max)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack((self.scores, scores)), np.hstack((self.ids, ids))
        best = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores, self.ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _whole(column: pa.ChunkedArray) -> np.ndarray:
    return np.floor(SCALE * np.stack(column.to_numpy()).astype(np.float64)).astype(np.int64)


def _ranked_tiles(anchors: pa.Table, rows: pa.Table, same_label: bool):
    """For each tile of rows: every anchor's scores, the best first, and the ids that they belong to."""
    rows = rows.sort_by("vec_id")
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _whole(rows["vector"]).T
    own, wanted, asked = anchors["vec_id"].to_numpy()[:, None], anchors["label"].to_numpy()[:, None], _whole(anchors["vector"])
    for start in range(0, len(ids), TILE):
        part = slice(start, start + TILE)
        fits = ((labels[part] == wanted) == same_label) & (ids[part] != own)
        scores = np.where(fits, multiply(asked, vectors[:, part]), NONE)
        order = np.argsort(-scores, axis=1, kind="stable")
        yield np.take_along_axis(scores, order, 1), ids[part][order]


def _rows_of(heaps: Heaps, **columns: np.ndarray) -> dict[str, np.ndarray]:
    """The heaps as flat columns, without empty places; other columns have a value for each heap."""
    row, place = np.nonzero(heaps.scores != NONE)
    return {n: c[row] for n, c in columns.items()} | {"id": heaps.ids[row, place], "score": heaps.scores[row, place]}


def _find_positives(keep: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        heaps = Heaps(anchors.num_rows, keep)
        if anchors.num_rows and rows.num_rows:
            for scores, ids in _ranked_tiles(anchors, rows, True):
                heaps.merge(scores[:, :keep], ids[:, :keep])
        return pa.table(_rows_of(heaps, anchor_id=anchors["vec_id"].to_numpy()))
    return run


def _find_negatives(keep: int, positives: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [_rows_of(Heaps(0, keep), anchor_id=np.zeros(0, np.int64), positive_id=np.zeros(0, np.int64), positive_score=np.zeros(0, np.int64))]
        if anchors.num_rows and rows.num_rows:
            known = Heaps(anchors.num_rows, positives)
            for i, pairs in enumerate(anchors["positives"].to_pylist()):
                for j, pair in enumerate(pairs):
                    known.scores[i, j], known.ids[i, j] = pair["score"], pair["id"]
            windows = [Heaps(anchors.num_rows, keep) for _ in range(positives)]
            for scores, ids in _ranked_tiles(anchors, rows, False):
                for top, heaps in zip(known.scores.T[:, :, None], windows):
                    at = (scores > top).sum(axis=1, keepdims=True) + np.arange(keep)
                    inside, at = at < scores.shape[1], np.minimum(at, scores.shape[1] - 1)
                    near = np.take_along_axis(scores, at, 1)
                    inside &= (near >= top - top // 5) & (top != NONE)      # 80 per cent of the positive's score, rounded up
                    heaps.merge(np.where(inside, near, NONE), np.take_along_axis(ids, at, 1))
            found += [_rows_of(heaps, anchor_id=anchors["vec_id"].to_numpy(), positive_id=i, positive_score=s)
                      for heaps, i, s in zip(windows, known.ids.T, known.scores.T)]
        return pa.table({n: np.concatenate([f[n] for f in found]) for n in found[0]})
    return run


def _paired(anchors: DataFrame, rows: DataFrame, search, schema: str, blocks: int, groups: int) -> DataFrame:
    """``search`` over every block of anchors with every block of rows."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", block(groups).alias("group"), spread(blocks).alias("block"))
    right = rows.select("*", block(blocks).alias("block"), spread(groups).alias("group"))
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, schema)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label in the positive's window.

    Needs ``vec_id``, ``embedding`` and ``label``; ``anchors`` says which rows are anchors.  The
    score of two rows is the inner product of their vectors in steps of 1/256.  Positives are the
    ``positives`` best other rows of the anchor's label.  A window reaches from 80 to 100 per cent
    of the positive's score, so a positive with a score below 0 has none.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``,
    ties by the smaller id.

    Rows without id, label or vector, with a component that is null or not finite, or with vectors
    of another size than most take no part.  Where an id repeats, its first row by vector and label
    counts.  Scores are exact as long as they fit into 64 bits.
    """
    spark = embeddings.sparkSession
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                              F.col("label").cast("long").alias("label"), anchors.alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False))))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sizes or not sizes[0]["size"]:
        return spark.createDataFrame([], schema)
    rows = stored(rows.where(F.size("vector") == sizes[0]["size"]).groupBy("vec_id")
                  .agg(F.min(F.struct("vector", "label", "anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    asked = rows.where("anchor").drop("anchor")
    blocks, groups = max(1, -(-rows.count() // ROWS)), max(1, -(-asked.count() // ANCHORS))
    first = lambda keys, id_: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), id_))
    near = (_paired(asked, rows.drop("anchor"), _find_positives(positives), "anchor_id long, id long, score long", blocks, groups)
            .withColumn("rank", first(["anchor_id"], "id")).where(F.col("rank") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    found = _paired(stored(asked.join(near, "vec_id"), "positives"), rows.drop("anchor"), _find_negatives(negatives, positives),
                    "anchor_id long, positive_id long, positive_score long, id long, score long", blocks, groups)
    return (found.withColumn("rank", first(["anchor_id", "positive_id"], "id")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
