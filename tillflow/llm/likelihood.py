"""Language-model scores by prediction from partial matches.

The model counts byte contexts of every length over all training texts.  A byte's
likelihood comes from the longest context that it has followed; each longer context
that it has not adds the cost of an escape, estimated from how many different bytes
did follow, and those bytes are excluded below.  A text's score is the sum over its
bytes and its end, next to a plain word-frequency score.

The counts grow with the corpus, so no task holds all of them.  Texts are dealt into
bundles.  Each bundle lists its distinct words and windows of bytes once and sends
them, in a packed list for each share of all keys, to where that share is counted and
measured; the lists come back with the results.  Windows that end in the same bytes are
in one share, which brings all their longer contexts along; the shortest contexts are
few enough for every task to know.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.llm.tables import stored
from tillflow.llm.text import LOWER, SPACE, mix, text_slices, word_hashes

ORDER = 5                   # bytes of context
SHORT = 2                   # bytes of context that every task knows the counts of: 2^24 entries at the very most
BUNDLE_BYTES = 16 << 20     # text that is summed up together
SHARES = 2                  # shares of all keys for each bundle

_BELOW = [np.uint64((1 << 8 * n) - 1) for n in range(9)]


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as their lower-cased words, a space after each and a line feed at the end, and where each text starts."""
    white = SPACE[data]
    keep = ~white
    keep[1:] |= ~white[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = ~white[starts]
    closed = np.zeros(len(data) + 1, np.int64)      # spaces to add where a text ends in a word
    full = np.diff(offsets) > 0
    closed[offsets[1:][full]] = ~white[offsets[1:][full] - 1]
    size = np.concatenate(([0], np.cumsum(keep)))
    ends = np.zeros(len(offsets) - 1, np.int64)
    ends[full] = closed[offsets[1:][full]]
    start = np.concatenate(([0], np.cumsum(np.diff(size[offsets]) + ends + 1)))
    out = np.full(start[-1], 32, np.uint8)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(size[offsets]))
    at = np.arange(size[-1]) + (start[:-1] - size[offsets[:-1]])[text]
    out[at] = np.where(white, 32, LOWER[data])[keep]
    out[start[1:] - 1] = 10
    return out, start


def windows(flat: np.ndarray, start: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each byte with the ``order`` bytes before it; before a text's start stand zeros."""
    wide = flat.astype(np.uint64)
    key = wide.copy()
    for back in range(1, order + 1):
        key[back:] |= wide[:-back] << np.uint64(8 * back) if len(wide) > back else np.zeros(0, np.uint64)
    for near in range(min(order, len(flat))):
        at = start[:-1] + near
        at = at[at < start[1:]]
        key[at] &= _BELOW[near + 1]
    return key


class PartialMatches:
    """Log likelihoods of bytes after contexts.

    All bytes that follow a context also follow the shorter ones inside it.  So what an
    escape excludes is known per context, and whole arrays of windows are scored at once.
    """

    def __init__(self, key: np.ndarray, count: np.ndarray, order: int = ORDER, short: PartialMatches | None = None):
        """``key`` holds windows of ``order`` context bytes and one more.

        With ``short``, a model of shorter contexts, it needs only the windows whose last
        context bytes, one more than ``short`` looks at, are those of the windows to measure.
        """
        self.order = order
        self.levels = list(short.levels) if short else []
        shorter = self.levels[-1][:2] if short else None
        for n in range(len(self.levels), order + 1):
            keys, counts = _merged(key & _BELOW[n + 1], count)
            context, first = np.unique(keys >> np.uint64(8), return_index=True)
            size = np.diff(np.append(first, len(keys)))
            total = np.add.reduceat(counts, first) if len(first) else counts
            covered = np.zeros(len(context))
            if n and len(first):        # what the next shorter context counts for the same bytes
                same = counts_of(shorter, keys & _BELOW[n])
                covered = np.add.reduceat(same, first)
            shorter = keys, counts
            self.levels.append((keys, counts, context, size.astype(float), total.astype(float), covered.astype(float)))

    def measure(self, key: np.ndarray) -> np.ndarray:
        """log10 of the likelihood of each window's last byte."""
        out, open_ = np.zeros(len(key)), np.ones(len(key), bool)
        less_total, less_size = np.zeros(len(key)), np.zeros(len(key))
        for n in range(self.order, -1, -1):
            keys, counts, context, size, total, covered = self.levels[n]
            if not len(keys):
                continue
            now = np.flatnonzero(open_)
            asked = key[now] & _BELOW[n + 1]
            at = np.minimum(np.searchsorted(context, asked >> np.uint64(8)), len(context) - 1)
            known = context[at] == asked >> np.uint64(8)
            now, asked, at = now[known], asked[known], at[known]
            kinds = size[at] - less_size[now]
            whole = total[at] - less_total[now] + kinds
            count = counts_of((keys, counts), asked)
            hit = count > 0
            out[now[hit]] += np.log10(count[hit] / whole[hit])
            open_[now[hit]] = False
            missed = ~hit
            some = missed & (kinds > 0)
            out[now[some]] += np.log10(kinds[some] / whole[some])
            less_total[now[missed]], less_size[now[missed]] = covered[at[missed]], size[at[missed]]
        out[open_] -= np.log10(np.maximum(1, 256 - less_size[open_]))
        return out


def counts_of(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The counts of ``keys`` in sorted keys and their counts; 0 for others."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], 0)


def _values_of(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The values of ``asked``, all of which are among the sorted ``keys``."""
    shift = np.uint64(62 - len(keys).bit_length())
    slot = np.zeros(1 << 64 - int(shift), np.int32)
    slot[mix(keys) >> shift] = np.arange(len(keys))
    at = slot[mix(asked) >> shift]
    other = np.flatnonzero(keys[at] != asked)       # another key has their slot
    at[other] = np.searchsorted(keys, asked[other])
    return values[at]


def _plain_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, plain bytes, and where each text starts, for about a megabyte at a time."""
    for at, data, offsets in text_slices(texts):
        yield at, *plain_bytes(data, offsets)


def _short_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often texts have each window of ``SHORT`` context bytes and one more."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for _, flat, start in _plain_slices(batch.column(0)):
            more = np.unique(windows(flat, start, SHORT), return_counts=True)
            keys, counts = _merged(np.concatenate((keys, more[0])), np.concatenate((counts, more[1])))
    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])


def _listed(shares: int) -> Callable[[pa.Table], pa.Table]:
    """A bundle's distinct words and windows, and how often its training texts have them, in a list for each share."""
    def run(bundle: pa.Table) -> pa.Table:
        train = bundle["train"].to_numpy()
        found: tuple[list, list] = [], []
        for at, flat, start in _plain_slices(bundle["text"]):
            learn = train[at:at + len(start) - 1]
            words, first = word_hashes(flat, start)
            for kind, keys, sizes in ((0, windows(flat, start), np.diff(start)), (1, words, np.diff(first))):
                used = np.repeat(learn, sizes)
                found[kind].append(np.unique(keys[used], return_counts=True))
                other = np.unique(keys[~used])
                found[kind].append((other, np.zeros(len(other), np.int64)))
        rows = []
        for kind in (0, 1):
            keys, used = _merged(*(np.concatenate(c) for c in zip(*found[kind])))
            share = mix(keys if kind else keys >> np.uint64(8) & _BELOW[SHORT + 1]) % np.uint64(shares)
            order = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64)).tolist()
            keys, used = keys[order], used[order].astype(np.int32)      # a bundle has fewer bytes than that
            rows += [(k, bundle["bundle"][0].as_py(), bool(kind), keys[a:b].tobytes(), used[a:b].tobytes())
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        kinds = pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["share", "bundle", "word", "keys", "used"])
    return run


def _measured(short) -> Callable[[pa.Table], pa.Table]:
    """The lists of one share with the counts of their words and the log likelihoods of their windows."""
    few: list[PartialMatches] = []

    def run(lists: pa.Table) -> pa.Table:
        if not few:
            few.append(PartialMatches(*short.value, SHORT))
        out = []
        for word in (False, True):
            mine = lists.filter(pc.equal(lists["word"], word))
            if not len(mine):
                continue
            keys = [np.frombuffer(k, np.uint64) for k in mine["keys"].to_pylist()]
            key, count = _merged(np.concatenate(keys), np.concatenate([np.frombuffer(u, np.int32) for u in mine["used"].to_pylist()]).astype(np.int64))
            seen = count > 0
            value = count.astype(float) if word else PartialMatches(key[seen], count[seen], short=few[0]).measure(key)
            values = [value[np.searchsorted(key, k)].tobytes() for k in keys]
            fresh = np.zeros(len(mine), np.int64)
            fresh[0] = seen.sum() if word else 0
            out.append(mine.select(["bundle", "word", "keys"]).append_column("values", pa.array(values, pa.binary())).append_column("vocabulary", pa.array(fresh)))
        return pa.concat_tables(out)
    return run


def _summed(bundle: pa.Table, found: pa.Table) -> pa.Table:
    """Sums over the words and windows of each text in a bundle."""
    tables = []
    for word in (False, True):
        mine = found.filter(pc.equal(found["word"], word))
        keys, values = (np.frombuffer(b"".join(mine[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("values", float)))
        order = np.argsort(keys)
        tables.append((keys[order], values[order]))
    out = []
    for _, flat, start in _plain_slices(bundle["text"]):
        words, first = word_hashes(flat, start)
        seen = _values_of(*tables[1], words) if len(words) else np.zeros(0)
        text = np.repeat(np.arange(len(start) - 1), np.diff(first))
        out.append((np.diff(first), *(np.bincount(text, v, len(start) - 1) for v in (seen > 0, np.log10(seen + 1))),
                    np.add.reduceat(_values_of(*tables[0], windows(flat, start)), start[:-1])))
    fresh = np.zeros(len(bundle), np.int64)
    fresh[0] = found["vocabulary"].to_numpy().sum()
    sums = (np.concatenate(c).astype(float) for c in zip(*out))
    return pa.table([bundle["doc_id"], bundle["train"], *sums, fresh], ["doc_id", "train", "tokens", "known", "base", "score", "vocabulary"])


def text_likelihoods(docs: DataFrame, train: Column) -> DataFrame:
    """Score every whole text with a model of the texts for which ``train`` holds.

    Returns, per input row, ``doc_id``, ``n_tokens`` (words and the text's end),
    ``n_known`` (those that training texts have), ``train_tokens``, ``base_score`` (log10
    likelihood by word frequencies with one added to each count) and ``score`` (log10
    likelihood by the byte contexts).  Letters A-Z are lower-cased.  A null text is an empty one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    bundles = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUNDLE_BYTES + 1
    few = (rows.where("train").select("text").mapInArrow(_short_windows, "key long, count long")
           .groupBy("key").agg(F.sum("count").alias("count")).toArrow())
    short = docs.sparkSession.sparkContext.broadcast((few["key"].to_numpy().view(np.uint64), few["count"].to_numpy()))

    dealt = rows.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)).cast("int")).groupBy("bundle")
    found = (dealt.applyInArrow(_listed(SHARES * bundles), "share int, bundle int, word boolean, keys binary, used binary")
             .groupBy("share").applyInArrow(_measured(short), "bundle int, word boolean, keys binary, values binary, vocabulary long"))
    sums = stored(dealt.cogroup(found.groupBy("bundle")).applyInArrow(
        _summed, "doc_id long, train boolean, tokens double, known double, base double, score double, vocabulary long"), "likelihoods")

    total = sums.agg(F.count_if("train"), F.sum(F.when(F.col("train"), F.col("tokens") + 1)), F.sum("vocabulary")).first()
    ends, tokens, words = (int(x or 0) for x in total)
    n = F.col("tokens") + 1
    return sums.select(
        "doc_id", n.cast("long").alias("n_tokens"), (F.col("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - n * float(np.log10(tokens + words + (ends > 0) + 1))).alias("base_score"),
        "score")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = text_likelihoods(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
