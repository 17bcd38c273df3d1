"""Find benchmark items in documents: SimHash over item-sized windows, multi-index Hamming search, exact check.

Each item is reduced to a 64-bit SimHash of its words, a longer word weighing more.  A window of about
the item's length slides over the documents word by word, and its SimHash is looked up among the items.
Windows without any five-word shingle of the benchmark cannot be similar to an item and are passed over.  The fingerprints are split into four blocks of 16 bits: if two differ in at most 19 bits, they
differ in at most 4 bits of some block, so tables of all block values within 4 bits find every item
within 19 bits.  What is found is compared exactly, by weighted five-word shingles, at every alignment
of the window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillsight.llm.words import Words, shingles_of, text_slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS, BLOCKS, BLOCK_BITS = 19, 4, 16
#: Items whose lengths differ by at most a sixteenth share a window length.
LENGTH_STEP = 16
#: A window's sums have 16 bits, so longer items are looked for in pieces of at most this many words.
PIECE_WORDS = 4096
#: Benchmarks are searched in parts of about this much text, one pass over the documents each.
PART_BYTES = 1 << 20

_NEARBY = np.array([0] + [sum(1 << b for b in bits) for n in range(1, RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)])
_LANES = np.array([sum(1 << 16 * b for b in range(4) if x >> b & 1) for x in range(16)], np.uint64)
LEAKS = "array<struct<item_id: long, first_word: int, n_words: int, similarity: double>>"


def _sums(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over the words: of the weights with each hash bit set, 16 bits to a sum, and of all weights."""
    weight = np.minimum(words.stops - words.starts, 8).astype(np.uint64)
    lanes = np.zeros((len(weight) + 1, 16), np.uint64)
    for i in range(16):
        np.cumsum(_LANES[(words.hashes >> np.uint64(4 * i)) & np.uint64(15)] * weight, out=lanes[1:, i])
    return lanes, np.concatenate([[0], np.cumsum(weight)]).astype(np.int64)


def _fingerprints(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """SimHash of each run of words.  A run's own sums stay below 2**16, so differences of running sums are exact."""
    lanes, weight = sums
    half = (weight[stops] - weight[starts]) // 2
    above = (lanes[stops] - lanes[starts]).view(np.uint16) > half[:, None].astype(np.uint16)
    return np.packbits(above, axis=1).view(np.uint64)[:, 0]


class _Class(NamedTuple):
    """Items, or pieces of items, of about one length; where in their items they start, and their fingerprints."""

    length: int
    items: np.ndarray
    offsets: np.ndarray
    prints: np.ndarray


@cache
def _tables(prints: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block, where the items near each value of the block start in a list, and that list."""
    tables = []
    for block in range(BLOCKS):
        value = (np.frombuffer(prints, np.uint64) >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & 0xFFFF
        near = (value[:, None] ^ _NEARBY).ravel()
        by_value = np.argsort(near, kind="stable")
        tables.append((np.searchsorted(near[by_value], np.arange((1 << BLOCK_BITS) + 1)).astype(np.int32), (by_value // len(_NEARBY)).astype(np.int32)))
    return tables


class _Item(NamedTuple):
    item_id: int
    length: int
    shingles: dict[int, int]


#: Known shingles are first sought by their upper 20 bits.
_FOLD = np.uint64(44)


def _folded(known: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << 20, bool)
    out[known >> _FOLD] = True
    return out


def _counted(shingles: np.ndarray) -> dict[int, int]:
    return dict(zip(*(x.tolist() for x in np.unique(shingles, return_counts=True)), strict=True))


def _index(rows: list[Row]) -> tuple[list[_Item], list[_Class], np.ndarray]:
    words = words_of(pa.array([r.text for r in rows], pa.string()))
    shingles, bounds = shingles_of(words, SHINGLE_WORDS)
    starts, lengths = words.bounds[:-1], np.diff(words.bounds)
    count = np.maximum(1, -(-lengths // PIECE_WORDS))
    owner = np.repeat(np.arange(len(rows)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    offsets, ends = (n * lengths[owner] // count[owner] for n in (number, number + 1))
    sizes = ends - offsets
    prints = _fingerprints(_sums(words), starts[owner] + offsets, starts[owner] + ends) if len(rows) else np.empty(0, np.uint64)
    items = [_Item(r.item_id, int(n), _counted(shingles[bounds[i] : bounds[i + 1]])) for i, (r, n) in enumerate(zip(rows, lengths, strict=True))]
    classes, order = [], [i for i in np.argsort(sizes, kind="stable") if sizes[i] >= SHINGLE_WORDS]
    while order:
        shortest = sizes[order[0]]
        group = np.array([i for i in order if sizes[i] <= shortest + shortest // LENGTH_STEP])
        order = order[len(group) :]
        classes.append(_Class(int(round(sizes[group].mean())), owner[group], offsets[group], prints[group]))
    return items, classes, np.unique(shingles)


def _candidates(words: Words, found: _Class, sums: tuple[np.ndarray, np.ndarray], marks: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, first word of the item, item) for all windows with marked words that are within the radius of an item or a piece."""
    last = np.maximum(words.bounds[1:] - found.length, words.bounds[:-1])
    row = np.repeat(np.arange(len(last)), np.diff(words.bounds))
    starts = np.arange(len(words.hashes))
    stops = np.minimum(starts + found.length, words.bounds[row + 1])
    marked = (marks[stops] > marks[starts]) & (starts <= last[row])
    row, starts = row[marked], starts[marked]
    prints = _fingerprints(sums, starts, stops[marked])
    pairs = []
    for block, (offsets, members) in enumerate(_tables(found.prints.tobytes())):
        value = (prints >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & 0xFFFF
        hits = offsets[value + 1] - offsets[value]
        window = np.repeat(np.arange(len(prints)), hits)
        item = members[np.arange(len(window)) - np.repeat(np.cumsum(hits) - hits - offsets[value], hits)]
        near = np.bitwise_count(prints[window] ^ found.prints[item]) <= RADIUS
        pairs.append(window[near] * len(found.items) + item[near])
    window, item = np.divmod(np.unique(np.concatenate(pairs)), len(found.items))
    # Neighbouring windows find the same item: one of each run of windows stands for them.
    spots = {(int(row[w]), int(i), int(starts[w]) // found.length): int(starts[w]) for w, i in zip(window, item, strict=True)}
    for (at, i, _), start in spots.items():
        yield at, start - int(found.offsets[i]), int(found.items[i])


def _best_alignment(shingles: np.ndarray, item: _Item) -> tuple[float, int]:
    """The highest weighted Jaccard similarity of the item with a run of as many shingles, and where that starts."""
    size = sum(item.shingles.values())
    known = np.array([x in item.shingles for x in shingles.tolist()])
    best = (0.0, 0)
    if not known.any():
        return best
    for start in range(max(1, len(shingles) - size + 1)):
        run = shingles[start : start + size]
        if 2 * known[start : start + size].sum() <= best[0] * size:
            continue
        shared = sum(min(n, item.shingles.get(x, 0)) for x, n in _counted(run).items())
        best = max(best, (shared / (size + len(run) - shared), -start))
    return best[0], -best[1]


def _search(column: pa.Array, items: list[_Item], classes: list[_Class], known: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(len(column))]
    shingles, bounds = shingles_of(words_of(column), SHINGLE_WORDS)
    maybe = np.flatnonzero(_folded(known)[shingles >> _FOLD])
    hits = np.unique(np.searchsorted(bounds, maybe[np.isin(shingles[maybe], known)], "right") - 1)
    if not len(hits):
        return out
    words = words_of(column.take(pa.array(hits)))
    shingles, bounds = shingles_of(words, SHINGLE_WORDS)
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    there = np.isin(shingles, known)
    marks[1 + np.flatnonzero(there) + _before(words, bounds)[there]] = 1
    marks, sums = np.cumsum(marks), _sums(words)
    best: list[dict[int, tuple[float, int]]] = [{} for _ in hits]
    for found in classes:
        for row, start, at in _candidates(words, found, sums, marks):
            item = items[at]
            # Before a later piece, a part of the item may be missing or something added.
            slack = found.length + (item.length // 4 if item.length > PIECE_WORDS else 0)
            first = max(0, start - int(words.bounds[row]) - slack)
            run = shingles[bounds[row] + first : min(bounds[row + 1], bounds[row] + first + item.length + 2 * slack)]
            similarity, offset = _best_alignment(run, item)
            if similarity >= SIMILARITY:
                best[row][at] = max(best[row].get(at, (0.0, 0)), (similarity, -first - offset))
    for i, x in zip(hits, best, strict=True):
        out[i] = [{"item_id": items[at].item_id, "first_word": -f, "n_words": items[at].length, "similarity": s} for at, (s, f) in sorted(x.items())]
    return out


def _before(words: Words, bounds: np.ndarray) -> np.ndarray:
    """For each shingle, how many more words than shingles the rows before its own have."""
    return np.repeat(words.bounds[:-1] - bounds[:-1], np.diff(bounds))


def _finder(rows: list[Row]) -> Callable[[Column], Column]:
    indexed = _index(rows)

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]))
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([x for part in text_slices([batch], size=1 << 20) for x in _search(part.column("text"), *indexed)], kind)

    return leaks


def with_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", out: str = "leaks") -> DataFrame:
    """Add an array column that names the benchmark items found in each text, whatever their case.

    ``items`` has ``item_id`` and ``text``.  An entry tells the item, where its best match starts (in words,
    from 0), the item's length in words, and the weighted Jaccard similarity of the five-word shingles,
    at least 0.75.  Texts that are null, empty or hold no item get an empty array.  Items that are null or
    have fewer than five words are too short to tell a leak and match nothing; of items equal in text,
    each is named.  A column that is already called ``out`` is replaced; other columns stay as they are.

    The items go to all executors in parts of about ``PART_BYTES``; each further part adds a pass.
    """
    ready = items.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where("text is not null")
    size = ready.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    found = []
    for part in range(parts):
        rows = ready.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        found.append(_finder(rows)(F.lower(text_column)))
    return docs.withColumn(out, F.concat(*found))
