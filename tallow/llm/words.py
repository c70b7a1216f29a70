"""Words and word hashes of whole Arrow text columns, computed with NumPy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All of them are found and hashed at once over the column's
UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

CHUNK_BYTES = 1 << 20


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self) -> tuple:
        return _Powers, (self._base,)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self._base, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self._inverse, size, 1 << 64))])
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_STEP)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; another seed gives another, independent-looking order."""
    x = x ^ np.uint64((seed * _BASE) & _MASK)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts.

    ``data`` holds the texts' bytes, ``starts``/``ends`` the byte range of every word,
    ``first`` the number of the first word of each text (one more entry than texts).
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of its texts; a null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as texts."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    letters = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each byte range of ``data``, equal for equal bytes."""
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z to a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), span_hashes(data, starts, ends))


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words.

    Entry ``i`` belongs to the run that starts at word ``i``; the second array says
    whether that run lies within one text.
    """
    n = len(words.hashes)
    inside = np.zeros(n, dtype=bool)
    if n < length:
        return np.zeros(n, dtype=np.uint64), inside
    up, down = _WORD_POWERS.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[:n], out=sums[1:])
    hashes = np.zeros(n, dtype=np.uint64)
    hashes[:n - length + 1] = mix((sums[length:] - sums[:n - length + 1]) * down[:n - length + 1])
    text_end = np.repeat(words.first[1:], words.counts)
    inside[:] = np.arange(n) + length <= text_end
    return hashes, inside


def range_hashes(words: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each range of words, from ``first`` up to but without ``last``."""
    up, down = _WORD_POWERS.upto(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[:len(words.hashes)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64), 5)


def in_chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
