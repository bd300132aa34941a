"""Passages that documents share word for word, by a sparse suffix array.

Of all suffixes only those are kept that start where the text itself says so: at the
word run whose hash is least among its neighbours.  Any two copies of a passage
choose the same places in it.  A copy has more than half its words on one side of such
a place, so places whose surroundings recur on neither side are left out.  Around the
others, every stretch of the least length that holds the place is hashed, and equal
stretches meet by their hash, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.tables import forget, split_by_keys, stored
from tillflow.llm.text import mix, powers, text_slices, word_hashes, word_spans

WORDS = 50      # shortest passage
RUN = 5         # words that kept suffixes are found by

_SCALE = mix(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)


def _row_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield words[a:b]


def chosen_places(words: np.ndarray, least: int = WORDS) -> np.ndarray:
    """For each stretch of ``least`` words, the position in it at which a suffix is kept."""
    count = len(words) - RUN + 1
    width = least - RUN + 1
    if count < width:
        return np.zeros(0, np.int64)
    runs = np.zeros(count, np.uint64)
    for k in range(RUN):
        runs += words[k:k + count] * _SCALE[k]
    return np.lib.stride_tricks.sliding_window_view(mix(runs), width).argmin(axis=1) + np.arange(count - width + 1)


def stretch_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words."""
    up, back = powers(len(words) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1])))
    return mix((total[size:] - total[:-size]) * back[:len(total) - size])


def _placed(key: list[np.ndarray], batch: pa.RecordBatch, at: list[np.ndarray]) -> pa.RecordBatch:
    size = [len(x) for x in at]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.uint64), *key]).view(np.int64)),
         *(pa.array(np.repeat(batch.column(k).to_numpy(), size)) for k in (0, 1)),
         pa.array(np.concatenate([np.zeros(0, np.int64), *at]).astype(np.int32))], ["key", "doc_id", "text_hash", "at"])


def _suffixes(least: int):
    """Each kept place with the hashes of what follows and of what leads up to it."""
    half = (least + RUN) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [], []
            for words in _row_words(batch.column(2)):
                at = np.unique(chosen_places(words, least))
                if len(at):
                    near = stretch_hashes(words, half)
                    after, before = at[at < len(near)], at[at >= half - RUN]
                    keys.append(np.concatenate((near[after], ~near[before + RUN - half])))
                    places.append(np.concatenate((after, before)))
                else:
                    keys.append(np.zeros(0, np.uint64))
                    places.append(at)
            yield _placed(keys, batch, places)
    return run


def _stretches(least: int):
    """The stretches of ``least`` words around the places that a text comes with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = [], []
            for words, kept in zip(_row_words(batch.column(2)), batch.column(3)):
                at = np.flatnonzero(np.isin(chosen_places(words, least), kept.values.to_numpy()))
                keys.append(stretch_hashes(words, least)[at])
                places.append(at)
            yield _placed(keys, batch, places)
    return run


def _joined(least: int):
    """Overlapping stretches of one text and kind become one span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at = lists.flatten().to_numpy().astype(np.int64)
            order = np.lexsort((at, row))
            row, at = row[order], at[order]
            new = np.append(True, (np.diff(row) > 0) | (np.diff(at) > least))[:len(at)]
            of = pa.array(row[new])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(of) for k in range(3)), pa.array(at[new]), pa.array(at[np.append(new[1:], True)[:len(at)]] + least)],
                ["doc_id", "text_hash", "first", "start", "stop"])
    return run


def repeated_passages(documents: DataFrame, least: int = WORDS) -> DataFrame:
    """Spans of at least ``least`` words that also stand elsewhere, in the same or another text.

    Needs ``doc_id`` and ``text``; upper and lower case A-Z and kinds of white space count as
    equal.  Returns ``doc_id``, ``text_hash`` (which tells texts of one ``doc_id`` apart), ``first``
    (whether this is the copy to keep: the one with the smallest ``doc_id``), ``start`` and ``stop``
    (word positions, the last one not included).  Rows without a ``doc_id``, and rows that repeat
    both ``doc_id`` and text, find nothing new.
    """
    docs = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
            .where("doc_id is not null and text is not null"))
    row = "key long, doc_id long, text_hash long, at int"
    place = F.struct("doc_id", "text_hash", "at")

    def again(places: DataFrame) -> DataFrame:
        return places.groupBy("key").agg(F.min(place).alias("keeper"), F.max(place).alias("last")).where("keeper < last").select("key", "keeper")

    suffixes = stored(docs.mapInArrow(_suffixes(least), row), "suffixes")
    one = F.xxhash64("doc_id", "text_hash", "at")
    twice = suffixes.groupBy("key").agg(F.min(one).alias("x"), F.max(one).alias("y")).where("x < y").select("key")
    kept = stored(suffixes.join(twice, "key").groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("kept")), "kept")
    forget(suffixes)
    texts = split_by_keys(docs, kept, ["doc_id", "text_hash"])[0]
    stretches = stored(texts.join(kept, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "kept")
                       .mapInArrow(_stretches(least), row), "stretches")
    forget(kept)
    return (stretches.join(again(stretches), "key").withColumn("first", F.col("keeper") == place)
            .groupBy("doc_id", "text_hash", "first").agg(F.collect_list("at").alias("at"))
            .mapInArrow(_joined(least), "doc_id long, text_hash long, first boolean, start long, stop long"))


def _cut(text: str, spans: list[dict]) -> str:
    data = np.frombuffer(text.encode(), np.uint8)
    at = np.append(word_spans(data, np.array([0, len(data)]))[0], len(data))
    keep = np.ones(len(at) - 1, bool)
    for s in sorted(spans, key=lambda s: s["first"]):       # copies to keep have the last say
        keep[s["start"]:s["stop"]] = s["first"]
    return data[np.append(np.ones(at[0], bool), np.repeat(keep, np.diff(at)))].tobytes().decode("utf-8", "replace")


def without_repeats(documents: DataFrame, least: int = WORDS) -> DataFrame:
    """``documents`` with every repeated passage left in its first place only.

    Each stretch of ``least`` words that is cut somewhere stays whole in its first place.  So
    words of a later copy stay where they also belong to the first copy of another passage.
    Columns and other texts stay as they are; a text of which nothing is left goes.
    """
    key = ["__doc", "__hash"]
    drop = stored(repeated_passages(documents, least)
                  .groupBy(F.col("doc_id").alias(key[0]), F.col("text_hash").alias(key[1]))
                  .agg(F.collect_list(F.struct("first", "start", "stop")).alias("__spans"))
                  .where(F.exists("__spans", lambda s: ~s["first"])), "cuts")
    columns, at = documents.columns, documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t, s) if s else t for t, s in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist())]
            made = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:len(columns)]]
            yield pa.RecordBatch.from_arrays(made, columns).filter(
                pa.array([not s or bool(t.strip()) for t, s in zip(texts, batch.column(len(columns)).to_pylist())], pa.bool_()))
    named = documents.withColumns({key[0]: F.col("doc_id").cast("long"), key[1]: F.xxhash64("text")})
    some, others = split_by_keys(named, drop, key)
    return (some.join(drop, key, "left").select(*(F.col(f"`{c}`") for c in columns), "__spans").mapInArrow(run, documents.schema)
            .unionByName(others.drop(*key)))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that documents repeat."""
    found = repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "first", "start", (F.col("stop") - F.col("start")).alias("n_words"))
