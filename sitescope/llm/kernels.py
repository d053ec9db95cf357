"""Vectorised work on the UTF-8 bytes behind Arrow string columns.

All functions take one chunk of documents as two arrays: ``data``, their bytes end to end, and
``offsets``, where each document starts (one more entry than documents). Hashes are 64 bits wide
and depend on content alone, so equal content in different tasks gets equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
U64 = np.uint64

#: Kinds of bytes; kind 0 separates words. The ASCII white space is space, tab, line feed, vertical tab,
#: form feed and carriage return. PLAIN has one kind of word, MIXED tells letters and digits from signs.
PLAIN = np.ones(256, np.uint8)
PLAIN[[0x20, *range(0x09, 0x0E)]] = 0
MIXED = PLAIN * 2
MIXED[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of at most ``limit`` bytes (a longer one stands alone): first, last + 1, data, offsets."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


@lru_cache(8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _byte_codes()[data]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of values[start:end] for every range, from one running sum over all values.

    The sum weighs value i with base**i; multiplying by the inverse of base**start makes equal
    ranges equal wherever they stand. Arithmetic is modulo 2**64.
    """
    base = 0x5851F42D4C957F2D
    size = 1 << max(10, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _powers(base, size)[: len(values)], out=total[1:], dtype=U64)
    return mix((total[ends] - total[starts]) * _powers(pow(base, -1, 1 << 64), size)[starts])


def byte_window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return range_hashes(byte_values(data), starts, starts + width)


def words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of one kind of byte inside a document, and each document's first run."""
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    starts, ends = np.flatnonzero(change[:-1] & (kind > 0)), np.flatnonzero(change[1:] & (kind > 0)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(byte_values(data), starts, ends)


def full_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """Start of every window of ``width`` items that ends inside its document; bounds: each document's first item."""
    n = np.maximum(np.diff(bounds) - width + 1, 0)
    return np.arange(n.sum()) + np.repeat(bounds[:-1] - np.cumsum(n) + n, n)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n items lie in one of the ranges at least."""
    step = np.zeros(n + 1, np.int32)
    np.add.at(step, starts, 1)
    np.subtract.at(step, ends, 1)
    return np.cumsum(step[:-1], out=step[:-1]) > 0


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and which of them occur more than once."""
    keys = np.sort(keys)
    new = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:-1])
    return keys[new[:-1]], ~new[1:][new[:-1]]
