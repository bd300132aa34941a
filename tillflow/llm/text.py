"""Vectorised word hashing over Arrow text columns, shared by the text jobs.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return, with A-Z lower-cased.  Everything here works on whole
texts; long columns are walked in slices of a few megabytes so that the working
memory of a task does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that close inputs give unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


RAW_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_WORD_BYTE = RAW_BYTE[LOWER]
_WORD_BYTE[SPACE] = 0
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(column: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    Null texts come out empty.  A single row longer than the limit forms a slice
    of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, n)
        yield row, raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data``, and the index of each row's first word (with the total last)."""
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    starts[cuts] = inside[cuts]
    at = np.flatnonzero(starts)
    return at, np.searchsorted(at, offsets)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, for rolling hashes."""
    size = max(SLICE_BYTES, 1 << max(0, count - 1).bit_length())
    made = [_powers(b, size) if size == SLICE_BYTES else _powers.__wrapped__(b, count) for b in (_BASE, _INVERSE)]
    return made[0][:count], made[1][:count]


def run_hashes(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hash the bytes from each position in ``at`` up to the next; ``table`` gives each byte's value."""
    if not len(at):
        return np.zeros(0, np.uint64)
    up, back = powers(len(data))
    return mix(np.add.reduceat(up * table[data], at) * back[at])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and the index of each row's first word."""
    at, first = word_spans(data, offsets)
    return run_hashes(data, at, _WORD_BYTE), first


def numbered_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each row's first word, the distinct word hashes, where each of these words starts, and every word's place among them."""
    start, first = word_spans(data, offsets)
    distinct, at, place = np.unique(run_hashes(data, start, _WORD_BYTE), return_index=True, return_inverse=True)
    return first, distinct, start[at], place


def spelled_words(data: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> list[bytes]:
    """The words that start at ``start``, in lower case."""
    edge = np.flatnonzero(np.concatenate((SPACE[data], [True])))
    stop = np.minimum(edge[np.searchsorted(edge, start)], offsets[np.searchsorted(offsets, start, "right")]) if len(start) else start
    raw = LOWER[data].tobytes()
    return [raw[a:b] for a, b in zip(start.tolist(), stop.tolist())]


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Each row's first word, the distinct word hashes, those words in lower case, and every word's place among them."""
    first, distinct, start, place = numbered_words(data, offsets)
    return first, distinct, spelled_words(data, offsets, start), place


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int = 5) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` consecutive words.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    scale = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled += words[k:k + len(rolled)] * scale[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                yield mix((words[a:b] * scale[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
