"""A text quality classifier: a linear model on n-gram indicators scaled by class counts.

Each text is the set of its byte trigrams and of its short runs of repeated and
fresh words, hashed into a fixed number of slots.  An indicator's value is the
log ratio of its share in good texts to its share in bad ones, and a hinge-loss
linear model on these values is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillflow.llm.text import mix, text_slices, word_hashes

BITS = 18
SAMPLE = 8000


def ngram_indicators(column: pa.Array, bits: int = BITS) -> Iterator[np.ndarray]:
    """Each whole text's distinct slots of byte trigrams and of word-repetition patterns."""
    down = np.uint64(64 - bits)
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        wide = data.astype(np.uint64)
        grams = np.zeros(len(data), np.uint32)
        if len(data) > 2:
            grams[:-2] = mix(wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]) >> down
        again = np.zeros(len(words), np.uint64)
        for back in (1, 2, 3, 4):
            again[back:] |= (words[back:] == words[:-back]).astype(np.uint64) << np.uint64(back)
        pattern = np.zeros(len(words), np.uint64)
        pattern[2:] = again[2:] | again[1:-1] << np.uint64(8) | again[:-2] << np.uint64(16)
        pattern = (mix(pattern + np.uint64(1 << 40)) >> down).astype(np.uint32)
        for a, b, c, d in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(np.concatenate((grams[a:max(a, b - 2)], pattern[c + 4:d])))


@dataclass
class LinearModel:
    """Slot weights, and the line that turns a margin into log odds."""
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / np.sqrt(max(1, len(slots)))) + self.bias

    def score(self, slots: np.ndarray) -> float:
        odds = self.slope * self.margin(slots) + self.shift
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def log_odds_line(margin: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve through margins and their 0/1 labels."""
    x = np.stack([margin, np.ones_like(margin)])
    target = np.where(label > 0, (label.sum() + 1) / (label.sum() + 2), 1 / ((label == 0).sum() + 2))
    line = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line += np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * line)
    return float(line[0]), float(line[1])


def fit_linear(rows: list[np.ndarray], label: np.ndarray, bits: int = BITS, cost: float = 1.0,
               epochs: int = 20, seed: int = 0) -> LinearModel:
    """Fit on indicator sets and 0/1 labels; with one class only, always predict it.

    Dual coordinate descent on the hinge loss: one multiplier a row, each step
    solving exactly for one of them.  The rarer class weighs as much in total as
    the other.  The log-odds line is fitted on rows that the margins were not.
    """
    ones = int(label.sum())
    if ones in (0, len(label)):
        return LinearModel(np.zeros(1 << bits, np.float32), 0.0, 0.0, 10.0 if ones else -10.0)
    order = np.random.default_rng(seed).permutation(len(rows))
    fit, held = order[len(rows) // 5:], order[:len(rows) // 5]
    counts = np.ones((2, 1 << bits))
    for i in fit:
        counts[int(label[i]), rows[i]] += 1
    counts /= np.array([[(label[fit] == k).sum() + 2.0] for k in (0, 1)])
    ratio = np.log(counts[1] / counts[0])
    sign = np.where(label > 0, 1.0, -1.0)
    upper = cost * len(label) / 2 / np.where(label > 0, ones, len(label) - ones)
    scale = [1 / np.sqrt(max(1, len(r))) for r in rows]
    value = {i: ratio[rows[i]] * scale[i] for i in fit}
    square = {i: float(value[i] @ value[i]) + 1 for i in fit}
    weights, bias, held_back = np.zeros(1 << bits), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed + 1)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(fit).tolist():
            slope = sign[i] * (float(weights[rows[i]] @ value[i]) + bias) - 1
            new = min(max(held_back[i] - slope / square[i], 0.0), upper[i])
            step = (new - held_back[i]) * sign[i]
            if step:
                held_back[i] = new
                weights[rows[i]] += step * value[i]
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    model = LinearModel((weights * ratio).astype(np.float32), bias, 1.0, 0.0)
    use = held if 0 < label[held].sum() < len(held) else fit
    model.slope, model.shift = log_odds_line(np.array([model.margin(rows[i]) for i in use]), label[use])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, size: int) -> DataFrame:
    """Training texts with their 0/1 ``label``: at most ``size`` / 2 of each, by a hash of their ids."""
    known = (labels.where(train & F.col(label).isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(label).cast("int").alias("label")))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for k in (0, 1)]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "text", "label"))


def _indicator_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [s.astype(np.uint32).tobytes() for s in ngram_indicators(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary()), batch.column(2)],
                                         ["doc_id", "slots", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, train: Column, sample: int = SAMPLE) -> LinearModel:
    """Fit on at most ``sample`` labelled texts, half of either class, for which ``train`` holds (a condition on ``doc_id``)."""
    rows = (labelled_sample(docs, labels, "quality", train, sample)
            .mapInArrow(_indicator_rows, "doc_id long, slots binary, label int").toArrow().sort_by("doc_id"))
    slots = [np.frombuffer(x, np.uint32) for x in rows["slots"].to_pylist()]
    return fit_linear(slots, rows["label"].to_numpy().astype(np.int64)) if slots else fit_linear([], np.ones(0, np.int64))


def with_score(docs: DataFrame, scorer: Callable[[pa.Array], list[float]]) -> DataFrame:
    """Append ``score`` to documents; ``scorer`` gives one value a text."""
    score = next(n for i in range(len(docs.columns) + 1)
                 if (n := "score" + "_" * i).lower() not in {c.lower() for c in docs.columns})
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scorer(batch.column(at)), pa.float64())],
                                             [*batch.schema.names, score])
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score, DoubleType())]))


def quality_scores(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``docs`` with a last column: the likelihood from 0 to 1 that a text is good.

    Reads nothing but ``text``.  Null and empty texts get the score of a text
    without any n-gram.  The new column is called ``score``, with underscores
    added while ``docs`` has a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_score(docs, lambda texts: [shared.value.score(s) for s in ngram_indicators(texts)])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for quality, learning from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
