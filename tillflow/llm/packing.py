"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for packing, and there are at most as many as a sequence has
tokens.  So the plan is made on the number of pieces of each length, whatever the
size of the corpus.  First come sets that provably dominate every alternative: if the
longest piece left has one best partner, and no two pieces that fit beside it
together fill more, the two share a sequence in some optimal packing and leave the
instance for good.  Best fit places the rest, longest first.  Spark then numbers the pieces of
each length and looks their places up in the plan.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tillflow.llm.tables import stored
from tillflow.llm.text import numbered_words, spelled_words, text_slices

LENGTH = 4096
END_ID = 1
REMEMBERED = 2_000_000  # words, of some 50 bytes each
JOINED = 100        # words that are encoded as one text
NUMBERED_BY = 64    # parts in which the pieces of one length are numbered

Sequences = tuple[int, list[tuple[int, int]]]   # how many alike; (length, pieces of it) in each


def _fullest_pair(sizes: list[int], left: dict[int, int], space: int) -> int:
    """The most that two pieces fill of ``space``."""
    low, high, most = 0, len(sizes) - 1, 0
    while low <= high:
        both = sizes[low] + sizes[high]
        if both > space or not left[sizes[high]]:
            high -= 1
            continue
        if left[sizes[low]] > (low == high):
            most = max(most, both)
        low += 1
    return most


def _three_fit(sizes: list[int], left: dict[int, int], space: int) -> bool:
    small = [s for s in sizes[:4] for _ in range(min(left[s], 3))][:3]
    return len(small) == 3 and sum(small) <= space


def dominant_pairs(counts: dict[int, int], capacity: int) -> tuple[list[Sequences], dict[int, int]]:
    """Fix sets that no other set with the same piece beats; also return the counts left.

    A piece and its largest fitting partner are such a set if they fill the sequence, or if no
    other pieces could take the partner's place and fill more: no three fit there, and no two
    exceed the partner.  Some best packing then has the set, so fixing it loses nothing.
    A piece for which that is not certain is left, and the next one is tried.
    """
    left, fixed = dict(counts), []
    sizes = sorted(s for s, n in left.items() if n)
    for top in reversed(sizes):
        space = capacity - top
        while left[top]:
            left[top] -= 1                      # the piece itself; the others are its partners
            best = next((s for s in reversed(sizes[:bisect_right(sizes, space)]) if left[s]), 0)
            certain = best in (0, space) or not _three_fit(sizes, left, space) and _fullest_pair(sizes, left, space) <= best
            left[top] += 1
            if not certain:
                break
            times = left[top] if not best else left[top] // 2 if best == top else min(left[top], left[best])
            fixed.append((times, [(top, 2)] if best == top else [(top, 1)] + ([(best, 1)] if best else [])))
            left[top] -= times * (1 + (best == top))
            if best and best != top:
                left[best] -= times
            sizes = [s for s in sizes if left[s]]
    return fixed, {s: n for s, n in left.items() if n}


def best_fit(counts: dict[int, int], capacity: int) -> list[Sequences]:
    """Place each piece, longest first, where it leaves the least room; alike sequences are handled as one."""
    open_: dict[int, list[Sequences]] = {}
    rooms: list[int] = []

    def put(room: int, group: Sequences) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append(group)

    for size in sorted(counts, reverse=True):
        todo = counts[size]
        while todo:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                alike, held = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, alike, held = capacity, -(-todo // (capacity // size)), []
            each = min(room // size, todo)
            used = min(alike, todo // each)
            if used < alike and (alike, held) != (alike, []):
                put(room, (alike - used, held))
            put(room - each * size, (used, [*held, (size, each)]))
            todo -= used * each
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = LENGTH) -> list[Sequences]:
    """A packing of ``counts[length]`` pieces of each length."""
    fixed, rest = dominant_pairs(counts, capacity)
    return fixed + best_fit(rest, capacity)


class _WordTokens:
    """Token ids of texts, word by word; a word met lately is not encoded again.

    Words are known by their hashes, in order, with the place of their ids in one array.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.forget()

    def forget(self) -> None:
        self.known, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.  Many words are encoded as one text, and told apart by position."""
        ids, size = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        spelled = [w.decode("utf-8", "replace") for w in words]
        lines = [spelled[k:k + JOINED] for k in range(0, len(spelled), JOINED)]
        for at in range(0, len(lines), JOINED):
            some = lines[at:at + JOINED]
            for line, made in zip(some, self.tokenizer.encode_batch([" ".join(x) for x in some], add_special_tokens=False)):
                ids.append(np.array(made.ids, np.uint32))
                begin = np.fromiter((a for a, _ in made.offsets), np.int64, len(ids[-1]))
                size.append(np.diff(np.searchsorted(begin, np.cumsum([0, *(len(w) + 1 for w in line)]))))
        return np.concatenate(ids), np.concatenate(size)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words that are not known yet; their hashes come in order."""
        ids, size = self.encoded(words)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate((self.ids, ids))

    def rows(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(texts):
            first, distinct, begin, place = numbered_words(data, offsets)
            fresh = np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, "right")
            if len(self.known) + fresh.sum() > REMEMBERED:
                self.forget()
                fresh[:] = True
            self.learn(distinct[fresh], spelled_words(data, offsets, begin[fresh]))
            at = np.searchsorted(self.known, distinct)[place]
            size = self.size[at]
            cells = np.concatenate(([0], np.cumsum(size)))
            ids = self.ids[np.arange(cells[-1]) + np.repeat(self.start[at] - cells[:-1], size)]
            for a, b in zip(cells[first[:-1]].tolist(), cells[first[1:]].tolist()):
                yield ids[a:b]


@cache
def _word_tokens(path: str) -> _WordTokens:
    """One for all tasks that a worker runs, so that words stay known."""
    return _WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Token ids of each whole text and an end id, cut only where they exceed ``length``.

    ``vocabulary`` is a tokenizer file that treats text between white space on its own and
    ignores case.  Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers).  A null or empty text is the end id alone.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokens(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder.rows(part.column(1))):
                    ids = np.append(ids, end_id).astype("<u4")
                    rows += [(doc, k, s, len(ids[s:s + length]), ids[s:s + length].tobytes())
                             for k, s in enumerate(range(0, len(ids), length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each gets.

    Needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.  The input is read
    more than once, so pass a stored table.  Sequences are gapless from offset 0.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERED_BY)).cast("int")
    counted = pieces.groupBy("length", part.alias("part")).count().collect()     # bounded by capacity and parts
    totals: dict[int, int] = {}
    before = {}
    for row in sorted(counted):
        before[row["length"], row["part"]] = totals.get(row["length"], 0)
        totals[row["length"]] = totals.get(row["length"], 0) + row["count"]
    base, runs, taken = 0, [], dict.fromkeys(totals, 0)
    for alike, held in plan_sequences(totals, capacity):
        places = accumulate((size * each for size, each in held), initial=0)
        for (size, each), offset in zip(held, places):
            runs.append((size, taken[size], each, base, offset))
            taken[size] += alike * each
        base += alike
    runs.sort()
    plan = np.array(runs, np.int64).reshape(-1, 5)
    offsets = np.zeros((capacity + 1, NUMBERED_BY), np.int64)
    for (size, k), n in before.items():
        offsets[size, k] = n
    shared = pieces.sparkSession.sparkContext.broadcast((plan, offsets))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, offsets = shared.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            size, k, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "__part", "__number"))
            number = offsets[size, k] + n - 1
            at = np.searchsorted(keys, size << 44 | number, "right") - 1
            among = number - plan[at, 1]
            each = plan[at, 2]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(plan[at, 3] + among // each),
                 pa.array(plan[at, 4] + among % each * size)], [*columns, "sequence_id", "offset"])

    order = Window.partitionBy("length", "__part").orderBy("doc_id", "piece", *(c for c in columns if c not in ("doc_id", "piece", "length")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("__part", part).withColumn("__number", F.row_number().over(order))
            .mapInArrow(run, f"{kinds}, sequence_id long, offset long"))


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The token ids of each sequence, for writing training files."""
    key = ["doc_id", "piece", "length"]
    found = pieces.select(*key, "ids").dropDuplicates(key).join(places, key)
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return found.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda x: x["ids"]), "")).alias("ids"))


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack documents; one row a piece, with a checksum in place of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, vocabulary)
    return pack_pieces(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))
