"""Near-duplicate documents: circulant MinHash signatures, banding, exact Jaccard on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import bucket_links, components, linked_ids
from tillsight.llm.durable import durable, small_side
from tillsight.llm.words import mixed, shingles_of, text_slices, words_of

SHINGLE_WORDS = 5
PERCENT = 75
#: 48 bands of 6 coordinates miss a pair of similarity 0.75 once in 10,000.
BANDS, ROWS = 48, 6
#: Four bits of each coordinate, in 64-bit words.  Pairs of similarity 0.75 differ in 67.5 of 288
#: coordinates' bits on average, with a deviation of 7.2.  At this limit one such pair in 1,000 is
#: passed over, and of those with a similarity of 0.8 one in 8 million.
SKETCH_WORDS, SKETCH_LIMIT = BANDS * ROWS // 16, 90

_SHIFT = np.uint32(15)
_FIRST, _SECOND = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_STEPS = (np.arange(BANDS * ROWS, dtype=np.uint32) * _FIRST)[:, None]
_BLOCK = 512


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty shingle set, from two permutations.

    The first permutation breaks up the set's structure.  Coordinate k is the least value of the second
    permutation, shifted circularly by k places: it is taken at (first(x) + k) modulo the universe.
    """
    places = (mixed(shingles) >> np.uint64(32)).astype(np.uint32) * _FIRST
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), _BLOCK):
        x = places[None, at : at + _BLOCK] + _STEPS
        x ^= x >> _SHIFT
        x *= _SECOND
        np.minimum(least, x.min(axis=1), out=least)
    return least


_PROFILE = "id long, n_shingles long, set_low long, set_high long, bands array<long>, sketch array<long>"
_FOURS = np.arange(0, 64, 4, dtype=np.uint64)
_FOLD = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles, bounds = shingles_of(words_of(batch.column("text")), SHINGLE_WORDS)
        rows = []
        for i in range(batch.num_rows):
            found = np.unique(shingles[bounds[i] : bounds[i + 1]])
            if not len(found):
                rows.append((0, 0, 0, [], []))
                continue
            least = signature(found)
            bands = mixed((least.reshape(BANDS, ROWS) * _FOLD).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            bits = ((least.reshape(-1, 16) & 15).astype(np.uint64) << _FOURS).sum(axis=1, dtype=np.uint64)
            low, high = mixed(found).sum(dtype=np.uint64), mixed(found ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)
            rows.append((len(found), low.view(np.int64), high.view(np.int64), bands.view(np.int64), bits.view(np.int64)))
        n, low, high, bands, sketch = zip(*rows, strict=True)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(x, kind) for x, kind in zip((n, low, high, bands, sketch), kinds, strict=True))],
            ["id", "n_shingles", "set_low", "set_high", "bands", "sketch"],
        )


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole shingle sets are similar enough."""
    for whole in batches:
        for batch in text_slices([whole], "text_a"):
            keep = np.zeros(batch.num_rows, bool)
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                (a, a_bounds), (b, b_bounds) = (shingles_of(words_of(part.column(c)), SHINGLE_WORDS) for c in ("text_a", "text_b"))
                for j in range(part.num_rows):
                    x, y = np.unique(a[a_bounds[j] : a_bounds[j + 1]]), np.unique(b[b_bounds[j] : b_bounds[j + 1]])
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    keep[i + j] = shared and 100 * shared >= PERCENT * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])


def _alike(x: str, y: str) -> Column:
    """Whether two sketches differ in few coordinates: a coordinate differs if one of its four bits does."""
    differ = F.lit(0)
    for i in range(SKETCH_WORDS):
        bits = F.col(f"{x}.s{i}").bitwiseXOR(F.col(f"{y}.s{i}"))
        halves = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        differ += F.bit_count(halves.bitwiseOR(F.shiftrightunsigned(halves, 2)).bitwiseAND(F.lit(0x1111111111111111)))
    return differ <= SKETCH_LIMIT


def near_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable through links) and ``kept`` (true for that document).  Only ids and texts are
    read; other columns may have any names.  A text with one to four words is a single shingle.  Null,
    empty and blank texts have no shingles and no links.  Repeated rows stay repeated, with the same group.
    Rows without an id link with nothing, get a null ``component_id`` and are not kept.

    Documents with equal sets are first folded into one; only one of each is banded and compared.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = durable(texts.mapInArrow(_profiles, _PROFILE))
    named = profiles.where("id is not null")
    same = ["set_low", "set_high", "n_shingles"]
    sets = durable(named.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first")))
    ones = named.join(sets.select(F.col("first").alias("id"), *same), ["id", *same], "left_semi").dropDuplicates(["id"])
    members = ones.select("id", F.explode("bands").alias("key"))
    sketches = ones.select("id", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)])

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = durable(pairs)
        used = linked_ids(pairs)
        needed = texts.join(used, "id", "left_semi").dropDuplicates(["id"])
        right = pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        both = right.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")

    groups = components(bucket_links(members, sketches, _alike, confirm))
    heads = sets.join(groups.withColumnRenamed("id", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("head"))
    group = F.when(F.col("id").isNotNull(), F.coalesce("head", "id"))
    return profiles.join(heads, same, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("id"), F.lit(False)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id.

    Of rows repeated with one id, one stays.  Rows without an id all stay.
    """
    groups = near_documents(docs, id_column, text_column).select(F.col("doc_id").alias("gone"), "kept").where("gone is not null")
    gone = durable(groups.groupBy("gone").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"))
    repeated = gone.where("kept")
    same = F.col(id_column) == F.col("gone")
    single = docs.join(small_side(gone, gone.count()), same, "left_anti")
    if repeated.isEmpty():
        return single
    again = docs.join(small_side(repeated, repeated.count()), same, "left_semi")
    return single.unionByName(again.dropDuplicates([id_column]))
