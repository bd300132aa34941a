"""Prepare a text corpus for training: drop poor and toxic documents, then repeats, then pack.

Each stage takes (spark, docs, root): the documents that the stage before kept, and the
folder with the label tables.  All but the last return the columns of ``documents``.

The stages share the executors' memory, and texts can be long.  So each has Spark hand texts to
Python by size: it sets ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.packing import pack_texts
from tillflow.llm.passages import without_repeats
from tillflow.llm.quality import fit_quality, quality_scores
from tillflow.llm.similar import without_similar
from tillflow.llm.tables import stored
from tillflow.llm.toxicity import fit_toxicity, toxicity_scores

BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """Bound what a task and its Python worker hold of the documents at once, however long these are."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, root)
    return run


def _learning(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


@_in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labelled ones, accepts."""
    scored = quality_scores(docs, fit_quality(*_learning(spark, root), F.lit(True)))
    return scored.where(F.col(scored.columns[-1]) >= 0.5).select(*(F.col(f"`{c}`") for c in docs.columns))


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not likelier toxic than not."""
    scored = toxicity_scores(docs, fit_toxicity(*_learning(spark, root), F.lit(True)))
    return scored.where(F.col(scored.columns[-1]) < 0.5).select(*(F.col(f"`{c}`") for c in docs.columns))


@_in_small_batches
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return without_similar(docs)


@_in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long passages that an earlier one has too."""
    return without_repeats(docs)


@_in_small_batches
def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each tokenised document, or piece of one, goes in the training sequences."""
    return pack_texts(docs)


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near-duplicates", keep_one_of_similar),
          ("repeated passages", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; each is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
