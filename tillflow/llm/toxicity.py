"""Toxicity by compression distance: which of two dictionaries packs a text's windows better.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.  A
window of a text that is much shorter under the toxic one is built from strings
that toxic texts keep using in ever new places.  Windows are single words, so a
lone insult in a long clean text counts in full; a word that a task has met before
is not compressed again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.llm.quality import labelled_sample, log_odds_line, with_score
from tillflow.llm.text import distinct_words, mix, text_slices

SAMPLE = 8000
LEVEL = 6
DICTIONARY_BYTES = 16384
LEAST_CONTRAST = 15.0
# Strings that end both dictionaries and, in another order, follow each word.  zstandard
# stores a window this short uncompressed unless several parts of it are sure to match.
PIECES = (b" qwxzjvkqzx", b" zkjqxwvyjq", b" vxqjzkwqyz", b" jyqzvwxkjv")

_EDGES = re.compile(rb"^[^a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff]+$")


def _window(word: bytes) -> bytes:
    return b" " + _EDGES.sub(b"", word) + b"".join(PIECES)


@dataclass
class CompressionModel:
    """The contents of the two dictionaries, and the log odds of a text's largest saving."""
    toxic: bytes
    ordinary: bytes
    slope: float = 0.0
    shift: float = -10.0

    def scorer(self) -> SavingScorer:
        return SavingScorer(self)


class SavingScorer:
    """Compresses words under both dictionaries, remembering the words of its task."""

    def __init__(self, model: CompressionModel):
        plain = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_dict_id=False, write_checksum=False)
        self.model = model
        self.under_toxic, self.under_ordinary = (
            zstandard.ZstdCompressor(compression_params=plain, dict_data=zstandard.ZstdCompressionDict(
                x, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for x in (model.toxic, model.ordinary))
        self.known: dict[bytes, int] = {}

    def saving(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on a word."""
        if word not in self.known:
            if len(self.known) >= 1_000_000:     # start over; a word measures the same again
                self.known.clear()
            window = _window(word)
            self.known[word] = len(self.under_ordinary(window)) - len(self.under_toxic(window))
        return self.known[word]

    def largest_savings(self, texts: pa.Array) -> np.ndarray:
        """The largest saving on any word of each text; 0 where there is none."""
        out = np.zeros(len(texts), np.int64)
        for row, data, offsets in text_slices(texts):
            first, _, spelled, place = distinct_words(data, offsets)
            if spelled:
                saved = np.array([self.saving(w) for w in spelled], np.int64)[place]
                full = np.flatnonzero(np.diff(first))
                out[row + full] = np.maximum(np.maximum.reduceat(saved, first[full]), 0)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        odds = self.model.slope * self.largest_savings(texts) + self.model.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train_dictionaries(texts: pa.Array, toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Contents for a toxic and an ordinary dictionary of one layout.

    A word's weight is the number of different words that it follows, so a passage
    that is copied around counts once.  The toxic part holds the words whose weight
    among toxic texts stands out most by a likelihood ratio; in the other
    dictionary common words fill its place.  The rest is the same in both.
    """
    pairs: list[list[np.ndarray]] = [[], []]
    names: dict[int, bytes] = {}
    for row, data, offsets in text_slices(texts):
        first, distinct, spelled, place = distinct_words(data, offsets)
        names.update(zip(distinct.tolist(), spelled))
        words = distinct[place]
        before = np.concatenate(([np.uint64(0)], words[:-1])) if len(words) else words
        label = np.repeat(toxic[row:row + len(first) - 1], np.diff(first))
        for k in (0, 1):
            pairs[k].append(np.unique(np.stack([words[label == k], before[label == k]]), axis=1))
    weight = []
    for side in pairs:
        both = np.unique(np.concatenate(side, axis=1), axis=1) if side else np.zeros((2, 0), np.uint64)
        weight.append(dict(zip(*(x.tolist() for x in np.unique(both[0], return_counts=True)))))
    total = [max(1, sum(w.values())) for w in weight]
    contrast = {}
    for word, a in weight[1].items():
        b = weight[0].get(word, 0)
        if a * total[0] > 8 * b * total[1]:
            share = (a + b) / sum(total)
            contrast[word] = 2 * (a * np.log(a / share / total[1]) + (b * np.log(b / share / total[0]) if b else 0))
    strong = sorted((w for w, g in contrast.items() if g >= LEAST_CONTRAST), key=lambda w: (contrast[w], w))
    common = sorted(weight[0], key=lambda w: (weight[0][w] * max(0, len(names[w]) - 2), w))

    def joined(words: list[int], size: int) -> bytes:
        return b" ".join(dict.fromkeys(_EDGES.sub(b"", names[w]) for w in words))[-size:]
    special = joined(strong, DICTIONARY_BYTES)
    shared = joined(common[-DICTIONARY_BYTES:], 2 * DICTIONARY_BYTES)
    fill = shared[:len(special)].rjust(len(special))
    return tuple(shared[len(special):] + b" " + x + b"".join(PIECES[::-1]) for x in (special, fill))


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column, sample: int = SAMPLE) -> CompressionModel:
    """Train on at most ``sample`` labelled texts, half of either class, for which ``train`` holds (a condition on ``doc_id``).

    Half of them make the dictionaries, the other half calibrate the odds.
    """
    rows = labelled_sample(docs, labels, "toxic", train, sample).toArrow().combine_chunks()
    rows = rows.take(pa.array(np.argsort(mix(rows["doc_id"].to_numpy().view(np.uint64)), kind="stable")))
    label, half = rows["label"].to_numpy().astype(np.int64), rows.num_rows // 2
    if not label.any():
        return CompressionModel(b" ", b" ")
    texts = rows["text"].combine_chunks()
    toxic, ordinary = train_dictionaries(texts.slice(0, half), label[:half])
    model = CompressionModel(toxic, ordinary)
    model.slope, model.shift = log_odds_line(
        model.scorer().largest_savings(texts.slice(half)).astype(float), label[half:])
    return model


def toxicity_scores(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``docs`` with a last column: the likelihood from 0 to 1 that a text is toxic.

    Reads nothing but ``text``.  Null and empty texts get the score of a text on
    which neither dictionary saves anything.  The new column is called ``score``,
    with underscores added while ``docs`` has a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorer: list[SavingScorer] = []

    def score(texts: pa.Array) -> np.ndarray:
        if not scorer:
            scorer.append(shared.value.scorer())
        return scorer[0].scores(texts)
    return with_score(docs, score)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
