"""Words and shingles of text columns, found and hashed in bulk with numpy inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z.  Words are known by 64-bit hashes: for any two given words, the chance that
they share one is about 1 in 10**19.  A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_CODES = mixed(_LOWER + np.uint64(1))
_PLACES = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE_BYTES, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _BACK = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


class Words(NamedTuple):
    """Hashes of all words; those of row i are ``bounds[i]:bounds[i + 1]``.  Starts and stops are offsets in ``data``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets at which its rows start and the last one ends."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(column: pa.Array) -> Words:
    """Find and hash every word of a string column."""
    data, rows = text_bytes(column)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = rows[:-1] < rows[1:]
    begin, end = rows[:-1][full], rows[1:][full] - 1
    first[begin], last[end] = inside[begin], inside[end]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(hashes_of(data, starts, stops), np.searchsorted(starts, rows), starts, stops, data)


def hashes_of(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs from each start to its stop; both rise."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(stops, low + PIECE_BYTES, "right"))
        if j <= i:
            out[i] = _long_hash(data[low : stops[i]])
            i += 1
            continue
        sums = np.zeros(stops[j - 1] - low + 1, np.uint64)
        np.cumsum(_CODES[data[low : stops[j - 1]]] * _POWERS[: len(sums) - 1], out=sums[1:])
        out[i:j] = (sums[stops[i:j] - low] - sums[starts[i:j] - low]) * _BACK[starts[i:j] - low]
        i = j
    return mixed(out)


def _long_hash(word: np.ndarray) -> int:
    """The hash of a word longer than a piece, summed piece by piece."""
    total = 0
    for at in range(0, len(word), PIECE_BYTES):
        part = word[at : at + PIECE_BYTES]
        total += int((_CODES[part] * _POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(BASE, at, 1 << 64)
    return total % (1 << 64)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds by row; a shorter row is one shingle, one without words none."""
    hashes, bounds = words.hashes, words.bounds
    keep, out = np.ones(len(hashes), bool), np.zeros(len(hashes), np.uint64)
    for back in range(1, size):
        tail = bounds[1:] - back
        keep[tail[tail >= bounds[:-1]]] = False
    runs = len(hashes) - size + 1
    if runs > 0:
        for place in range(size):
            out[:runs] += hashes[place : place + runs] * _PLACES[place]
    counts = np.diff(bounds)
    short = bounds[:-1][(counts > 0) & (counts < size)]
    length = counts[(counts > 0) & (counts < size)]
    whole = length.astype(np.uint64)
    for place in range(size - 1):
        there = length > place
        whole[there] += hashes[short[there] + place] * _PLACES[place]
    out[short], keep[short] = whole, True
    return mixed(out[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def distinct_pairs(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (row, hash) once, in order, and how often it occurs."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new], np.diff(np.append(np.flatnonzero(new), len(row)))


def rows_of(words: Words) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
