"""Words, shingles and byte statistics of whole batches of texts with numpy.

An Arrow string column is one run of UTF-8 bytes plus offsets.  The helpers
here work on that run directly, so no Python object is made per word.  A word
is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Null texts count as empty.

Words, lines and shingles are compared by 64-bit hashes.  Among a billion
different words the expected number of colliding pairs is about 0.03.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (n + 1 offsets)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    off = off.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[off[0]:off[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, off - off[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece hold about ``most_bytes``; a longer text stays whole."""
    _, off = flat_bytes(batch.column(column))
    begin, n = 0, batch.num_rows
    while begin < n:
        end = max(begin + 1, int(np.searchsorted(off, off[begin] + most_bytes, "right")) - 1)
        yield batch.slice(begin, min(end, n) - begin)
        begin = min(end, n)
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, which a worker that serves several tasks would else keep."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):  # not every C library keeps freed memory
        libc.malloc_trim(0)


class PrefixHash:
    """Hashes of any stretches of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = self._sums[1:]  # worked on in place, as they take eight times the memory of the text
        values[:] = data
        values += np.uint64(1)
        values *= up[:len(data)]
        np.cumsum(values, out=values)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def word_spans(data: np.ndarray, off: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the number of words before it (n + 1 values).

    ``between`` marks the byte values that part words.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(off), np.int64)
    space = between[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    before[off[:-1][off[:-1] < n]] = True
    after[off[1:][off[1:] > 0] - 1] = True
    start = np.flatnonzero(before & ~space)
    end = np.flatnonzero(after & ~space) + 1
    return start, end, np.searchsorted(start, off)


def shingle_hashes(words: np.ndarray, word_off: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words that lie in one text, and where each text's windows begin.

    A text with fewer words, but at least one, has its whole sequence as its only window.
    """
    counts = np.diff(word_off)
    n = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out_off = np.concatenate(([0], np.cumsum(n)))
    if len(words) >= width:
        rolled = words[:len(words) - width + 1].copy()
        for j in range(1, width):
            rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[j:len(words) - width + 1 + j]
        rolled = mix(rolled)
    else:
        rolled = np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(counts)), n)
    at = word_off[:-1][text] + np.arange(len(text)) - out_off[:-1][text]
    short = counts[text] < width
    out = np.zeros(len(text), np.uint64)
    out[~short] = rolled[at[~short]]
    for i in np.flatnonzero(short):
        h = np.uint64(counts[text[i]])
        for w in words[word_off[text[i]]:word_off[text[i] + 1]]:
            h = mix(np.atleast_1d(h) + w)[0]
        out[i] = h
    return out, out_off


def totals(values: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; an empty stretch gives 0."""
    sums = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return sums[off[1:]] - sums[off[:-1]]
