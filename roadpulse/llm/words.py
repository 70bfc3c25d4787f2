"""Words, shingles and word windows of Arrow text columns as 64-bit hashes.

Everything works on a whole column at once with NumPy, so a task spends a few
nanoseconds per character and holds one slice of a few megabytes at a time. A
word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes depend only on the words' bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 4 << 20
_LANES = 32  # words longer than this many 8-byte lanes are digested one by one
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the concatenation of two hashed sequences."""
    return mix(a * _ODD + b)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding at most ``max_bytes`` of text
    each; a single longer text makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts
    (one more offset than texts). Null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Word hashes of a column; those of text i are ``hashes[first[i]:first[i+1]]``
    and ``text_of`` names each word's text."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words starting at each word, and
        which of them lie within one text."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        last = self.first[1:][self.text_of[:n]]
        return window_hashes(self.hashes, width), np.arange(n) + width <= last


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive items, by doubling."""
    part, size, out, done = hashes, 1, None, 0
    n = len(hashes) - width + 1
    while True:
        if width & size:
            out = part[:n] if out is None else joined(out, part[done:done + n])
            done += size
        if done == width:
            return out
        part = joined(part[:-size], part[size:])
        size *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def word_hashes(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    begins[full] = inside[full]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    stops[ends] = inside[ends]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(stops) + 1 - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64))
    left, at, rows = lengths, starts, slice(None)
    for _ in range(_LANES):
        hashes[rows] = mix((hashes[rows] ^ (eight[at] & _KEEP[np.minimum(left, 8)])) * _ODD)
        more = np.flatnonzero(left > 8)
        if not len(more):
            break
        rows = more if isinstance(rows, slice) else rows[more]
        left, at = left[more] - 8, at[more] + 8
    else:
        for row in rows:
            word = data[starts[row]:starts[row] + lengths[row]].tobytes()
            hashes[row] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return Words(hashes, np.searchsorted(starts, offsets))


def long_ids(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary column whose row i holds ``values[offsets[i]:offsets[i+1]]``."""
    size = values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unragged(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of :func:`ragged`: all values and the offsets of each row."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = np.dtype(dtype).itemsize
    if data is None:
        return np.zeros(0, dtype), np.zeros(len(offsets), np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return np.frombuffer(raw.tobytes(), dtype), (offsets - offsets[0]) // size
