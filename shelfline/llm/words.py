"""Words and word shingles of Arrow text columns as numpy hashes.

A word is a run of ASCII digits, letters (A-Z count as a-z) and non-ASCII
characters.  All functions work on the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_FOLD = np.zeros(256, np.uint8)
for _byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _FOLD[_byte] = _byte
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of several texts: hashes, byte ranges, and for each text the index of its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows [i, j) of a string column with their joined bytes and offsets, about ``limit`` bytes at a time.

    A null counts as an empty text.  A text is never split, so a longer one makes a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def by_bytes(batch: pa.RecordBatch, columns: tuple[int, ...], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose string columns hold about ``limit`` bytes together, one row at least."""
    size = sum(pc.fill_null(pc.binary_length(batch.column(k)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for k in columns)
    part = np.cumsum(size) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for i, j in zip(edges, edges[1:]):
        if j > i:
            yield batch.slice(i, j - i)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, base, np.uint64))])


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    return _powers(base, max(CHUNK_BYTES + 1, 1 << int(n).bit_length()))[:n]


def running(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def range_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Hashes of byte ranges, alike for equal bytes wherever they stand."""
    sums = byte_sums(folded) if sums is None else sums
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(folded) + 1)[starts])


def byte_sums(folded: np.ndarray) -> np.ndarray:
    return running(folded * powers(_BASE, len(folded)))


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and 0 where no word is."""
    return _FOLD[data]


def word_ranges(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and for each text the index of its first word; words stop where a text does."""
    inside = folded != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(folded))]
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    folded = fold(data)
    starts, ends, first = word_ranges(folded, offsets)
    return Words(range_hashes(folded, starts, ends), starts, ends, first)


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and for each text the index of its first.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    hashes, first = found.hashes, found.first
    n = np.diff(first)
    made = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    last = np.repeat(first[1:], made)
    for k in range(size):
        total = total * _STEP + np.where(at + k < last, padded[at + k], np.uint64(k + 1))
    return mix(total), begin


def text_sums(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's whole word sequence."""
    n = np.diff(found.first)
    local = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], n)
    out = []
    for salt in (0x632BE59BD9B4E019, 0x9E6C63D0876A9A47):
        sums = running(mix(found.hashes ^ np.uint64(salt)) * powers(_BASE, len(found.hashes))[local])
        out.append(mix(sums[found.first[1:]] - sums[found.first[:-1]] + n.astype(np.uint64)))
    return out[0], out[1]
