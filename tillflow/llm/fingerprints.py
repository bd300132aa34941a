"""Fingerprints of documents from their least probable stretches.

Every window of 64 bytes has a rarity: the information in its bytes under fixed byte
frequencies, which come from the whole corpus.  Windows rarer than all others near them
are features of the text.  Their hashes go into Bloom filters, chained so that each holds
a bounded number of features, and two fingerprints are compared by the bits their filters
share beyond chance.  An edit only changes the features that it touches.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.text import RAW_BYTE, mix, powers, text_slices

WINDOW = 64
NEAR = 16               # a feature is rarer than all windows that start within so many bytes
BITS = 2048             # of one filter
HASHES = 5
FEATURES = 128          # in one filter
BLOCK_BYTES = 32 << 20  # text that one task reads in order


def byte_information(docs: DataFrame) -> np.ndarray:
    """The information in each byte value, in 1/16 bits, under its frequency in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0)):
                total += np.bincount(data, minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "count"])
    counts = np.ones(256)
    for byte, n in docs.select("text").mapInArrow(run, "byte int, count long").groupBy("byte").sum("count").collect():
        counts[byte] += n
    return np.minimum(255, np.round(-16 * np.log2(counts / counts.sum()))).astype(np.int32)


def features(data: np.ndarray, information: np.ndarray) -> np.ndarray:
    """Hashes of the windows that are rarer than their neighbours; a shorter text is one window."""
    if not len(data):
        return np.zeros(0, np.uint64)
    width = min(WINDOW, len(data))
    total = np.concatenate(([0], np.cumsum(information[data], dtype=np.int64)))
    rarity = total[width:] - total[:-width]
    # equally rare windows are told apart by bytes that they start and end with
    rank = rarity.astype(np.uint64) << np.uint64(40) | mix(
        RAW_BYTE[data[:len(rarity)]] + RAW_BYTE[data[width - 1:]] * np.uint64(3)) >> np.uint64(24)
    top, reach = np.pad(rank, NEAR), 1
    while reach * 2 <= 2 * NEAR + 1:
        top = np.maximum(top[:-reach], top[reach:])
        reach *= 2
    rest = 2 * NEAR + 1 - reach
    if rest:
        top = np.maximum(top[:len(top) - rest], top[rest:])
    at = np.flatnonzero(rank == top)
    spelled = RAW_BYTE[data[at[:, None] + np.arange(width)]]
    return np.unique(mix(spelled @ powers(width)[0]))


def fingerprint(data: np.ndarray, information: np.ndarray) -> str:
    """The text's filters, as base64."""
    hashes = features(data, information)
    count = -(-len(hashes) // FEATURES)
    filters = np.zeros((count, BITS), np.uint8)
    # a feature's filter depends on its hash, so that filters of alike texts correspond
    own = (hashes >> np.uint64(32)) * np.uint64(max(1, count)) >> np.uint64(32)
    for k in range(HASHES):
        filters[own.astype(np.int64), (mix(hashes + np.uint64(k)) % np.uint64(BITS)).astype(np.int64)] = 1
    return b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def likeness(one: str, other: str) -> float:
    """Share of the sparser fingerprint's bits that the other has too, from 0 (as by chance) to 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(b64decode(x), np.uint64).reshape(-1, BITS // 64) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    # filters split the range of hashes evenly, so a filter's features lie where the ranges overlap
    first = np.arange(len(a)) * len(b) // len(a)
    last = -(-(np.arange(len(a)) + 1) * len(b) // len(a))
    shared = least = chance = 0.0
    for x, i, j in zip(a, first.tolist(), last.tolist()):
        y = np.bitwise_or.reduce(b[i:j], axis=0)
        m, n = int(np.bitwise_count(x).sum()), int(np.bitwise_count(y).sum())
        shared += int(np.bitwise_count(x & y).sum())
        least += min(m, n)
        chance += m * n / BITS
    return float(min(1.0, max(0.0, (shared - chance) / max(1.0, least - chance))))


def _edited(text: str, following: str) -> str:
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def _compared(information: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(text: str) -> str:
            return fingerprint(np.frombuffer(text.encode(), np.uint8), information)

        last = None
        for batch in batches:
            out = []
            for block, doc, text, guest in zip(*(c.to_pylist() for c in batch.columns)):
                own = digest(text)
                if last and last[0] == block and not last[3]:
                    changed = _edited(last[2], text)
                    edited = digest(changed)
                    out.append((last[1], len(last[2]), sha256(changed.encode()).hexdigest(), last[4], edited,
                                likeness(last[4], edited), likeness(last[4], own)))
                last = block, doc, text, guest, own
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(zip(*out))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    return run


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each whole text and an edited one, and compare it with that and with the next document.

    The edit replaces the last quarter of a text by the start of the next document's, in
    ascending ``doc_id`` and after the last again the first.  Rows that share a ``doc_id`` follow
    each other by text.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text is an empty one; rows
    without a ``doc_id`` come first.  Empty texts have an empty fingerprint, like each other alone.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size, count = docs.agg(F.sum(F.octet_length("text").cast("long")), F.count("*")).first()
    if not count:
        return docs.mapInArrow(lambda batches: iter(()), _SCHEMA)
    parts = max(1, -(-size // BLOCK_BYTES))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    block = F.lit(0)
    if bounds:
        cuts = F.array(*(F.lit(int(b)) for b in bounds))
        block = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(cuts, lambda b: b <= F.col("doc_id"))))
    # each block's first document also closes the block before it
    docs = docs.withColumn("block", block)
    order = F.struct("doc_id", F.xxhash64("text").alias("tie"))
    first = sorted(docs.groupBy("block").agg(F.min(order).alias("first")).collect())
    before = {row["block"]: first[i - 1]["block"] for i, row in enumerate(first)}
    guests = documents.sparkSession.createDataFrame(
        [(row["block"], row["first"]["doc_id"], row["first"]["tie"], before[row["block"]]) for row in first],
        "block int, doc_id long, tie long, into int")
    docs = docs.withColumn("tie", F.xxhash64("text"))
    guest = (docs.join(F.broadcast(guests), (docs.block == guests.block) & docs.doc_id.eqNullSafe(guests.doc_id) & (docs.tie == guests.tie))
             .select(guests["into"].alias("block"), docs.doc_id, "text", docs.tie, F.lit(True).alias("guest"))
             .dropDuplicates(["block"]))
    rows = docs.select("block", "doc_id", "text", "tie", F.lit(False).alias("guest")).unionByName(guest)
    return (rows.repartition(4 * len(first), "block").sortWithinPartitions("block", "guest", "doc_id", "tie")
            .select("block", "doc_id", "text", "guest").mapInArrow(_compared(byte_information(documents)), _SCHEMA))


_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents."""
    return fingerprint_documents(spark.read.parquet(f"{root}/documents.parquet"))
