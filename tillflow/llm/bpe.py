"""Byte-pair encoding with one pass over each word, and decoding.

Within a word, every prefix has exactly one last token in its encoding.  An
automaton lists the tokens that end at each position; the one that belongs there is
the one which may follow the last token of what lies before it.  Whether two tokens
may be neighbours depends on them alone: merging never joins across their border.
The last tokens, followed backwards from the end, are the encoding.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.text import RAW_BYTE, SPACE, run_hashes, text_slices

REMEMBERED = 600_000
# The pretokens of byte-level BPE vocabularies; \s is spelled out, as engines differ on it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRETOKEN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+"
                         rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        letters = _byte_letters()
        def spelled(token: str) -> bytes:
            return bytes(letters[c] for c in token)
        ids = made["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in made.get("added_tokens", ())}
        self.bytes = {i: spelled(t) for t, i in ids.items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.split: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.age = dict.fromkeys(self.bytes, -1)
        for rank, pair in enumerate(made["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = ids[a + b]
            self.merged[ids[a], ids[b]] = rank
            if whole not in self.split:
                self.split[whole], self.age[whole] = (ids[a], ids[b]), rank
        self.automaton = ahocorasick.Automaton()
        for i, b in self.bytes.items():
            if self.age[i] >= 0 or len(b) == 1:
                self.automaton.add_word(b.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.size = {i: len(b) for i, b in self.bytes.items()}
        self.known: dict[bytes, bytes] = {}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        width = np.zeros(max(self.bytes) + 1, np.int64)
        for i, b in self.bytes.items():
            width[i] = len(b)
        self.start = np.concatenate(([0], np.cumsum(width)))
        self.flat = np.frombuffer(b"".join(self.bytes.get(i, b"") for i in range(len(width))), np.uint8)

    def neighbours(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens standing.

        Undo the merges that made them, latest first.  If at some stage the pieces at
        the border form a merge that comes before the one just undone, that merge
        would have happened instead.
        """
        until, from_left = len(self.merged), False
        while True:
            rank = self.merged.get((left, right))
            # of equal merges the leftmost happens first, so one on the right just undone came too late
            if rank is not None and (rank < until or rank == until and not from_left):
                return False
            older, newer = self.age[left], self.age[right]
            if older < 0 and newer < 0:
                return True
            from_left, until = older > newer, max(older, newer)
            if from_left:
                left = self.split[left][1]
            else:
                right = self.split[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one pretoken."""
        last, size, pairs = [-1] * (len(word) + 1), self.size, self.pairs
        for end, token in self.automaton.iter(word.decode("latin-1")):
            if last[end + 1] >= 0:
                continue
            if before := end + 1 - size[token]:
                if (left := last[before]) < 0:
                    continue
                if (fits := pairs.get((left, token))) is None:
                    fits = pairs[left, token] = self.neighbours(left, token)
                if not fits:
                    continue
            last[end + 1] = token
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= size[last[at]]
        return out[::-1]

    def _encode_run(self, run: bytes) -> bytes:
        out: list[int] = []
        text, at = run.decode("utf-8", "replace"), 0
        for hit in [*self.cut.finditer(text), None]:
            for word in PRETOKEN.findall(text[at:hit.start() if hit else len(text)]):
                out += self.encode_word(word.encode())
            if hit:
                out.append(self.special[hit[0]])
                at = hit.end()
        return array("I", out).tobytes()

    def encode_rows(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each whole text.

        Text is taken apart where white space follows something else: no pretoken
        reaches across.  A run that a task has met lately is not encoded again.
        """
        for _, data, offsets in text_slices(texts):
            white = SPACE[data]
            cut = np.zeros(len(data), bool)
            cut[1:] = white[1:] & ~white[:-1]
            # white space outside ASCII joins the run of white space that it touches
            cut[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
            cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
            cut[offsets[:-1][np.diff(offsets) > 0]] = True
            start = np.flatnonzero(cut)
            distinct, at, place = np.unique(run_hashes(data, start, RAW_BYTE), return_index=True, return_inverse=True)
            raw, stop = data.tobytes(), np.append(start, len(data))
            tokens = []
            for a, b in zip(start[at].tolist(), stop[at + 1].tolist()):
                run = raw[a:b]
                if (found := self.known.get(run)) is None:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    found = self.known[run] = self._encode_run(run)
                tokens.append(found)
            size = np.array([len(t) // 4 for t in tokens], np.int64)
            flat = np.frombuffer(b"".join(tokens), np.uint32)
            first = np.cumsum(size) - size
            cells = np.concatenate(([0], np.cumsum(size[place])))
            ids = flat[np.arange(cells[-1]) + np.repeat(first[place] - cells[:-1], size[place])]
            rows = cells[np.searchsorted(start, offsets)]
            for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                yield ids[a:b]

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids spell; bytes that are no UTF-8 become replacement characters."""
        ids = ids.astype(np.int64)
        size = self.start[ids + 1] - self.start[ids]
        cells = np.cumsum(size)
        at = np.arange(cells[-1] if len(cells) else 0) + np.repeat(self.start[ids] - cells + size, size)
        return self.flat[at].tobytes().decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text with the byte-level vocabulary file ``vocabulary``.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers) and
    ``decoded``, one row per input row.  A null text is encoded like an empty one.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    encoder: list[ByteEncoder] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder:
            encoder.append(ByteEncoder(SparkFiles.get(name)))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = list(encoder[0].encode_rows(part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                     pa.array([encoder[0].decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def document_encodings(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
