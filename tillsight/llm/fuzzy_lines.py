"""Fuzzy line dedup: MinHash of normalised lines' character runs, edit similarity, one line kept per group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import bucket_links, components
from tillsight.llm.durable import durable, release
from tillsight.llm.marks import marked, marks_of
from tillsight.llm.words import Words, hashes_of, mixed, rows_of, text_bytes, text_slices, words_of

#: Lines are compared if they agree in the least hash of their runs of so many bytes, for one of so many hash functions.
RUN_BYTES, RUN_KEYS = 16, 10
#: Edits leave few such runs in a short line.  Up to ``FEW_BYTES``, lines are also compared if they agree in two least hashes
#: of shorter runs.
FEW_BYTES, SHORT_RUN_BYTES, SHORT_RUN_KEYS = 64, 7, 8
#: Lines are alike if the edits between them are at most this share of the longer one.
EDITS = 0.1
#: Lines are first compared by how often they have runs of so many characters.
PROFILE_RUN = 4
#: Up to this many characters, lines that are one edit apart are all found: they agree once a character is left out of each.
SHORT = 20


#: Bytes as they are compared: A-Z as a-z, digits as 0, other ASCII signs and all white space as spaces.
_PLAIN = np.array([ord(c) if (c := chr(i).lower()).isalpha() or i > 127 else 48 if c.isdigit() else 10 if i == 10 else 32 for i in range(256)], np.uint8)
_PLAIN[128:] = np.arange(128, 256)


def _lines(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of a string column, made plain; the row of each and its number in the row."""
    data, rows = text_bytes(column)
    data = _PLAIN[data]
    breaks = np.flatnonzero(data == 10)
    # A line starts at each row's start and after each break inside it.
    starts = np.sort(np.concatenate([rows[:-1], breaks + 1]), kind="stable")
    row = np.searchsorted(rows[:-1], starts, "right") - 1
    extra = np.zeros(len(starts), bool)
    extra[1:] = starts[1:] == starts[:-1]
    inside = ~extra & (starts < rows[row + 1])
    starts, row = starts[inside], row[inside]
    number = np.searchsorted(breaks, starts, "left") - np.searchsorted(breaks, rows[row], "left")
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, offsets, pa.py_buffer(data)]), row, number


def _names(words: Words) -> np.ndarray:
    """A hash of each row's words in their order."""
    place = (np.arange(len(words.hashes)) - words.bounds[rows_of(words)]).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words.hashes + place * np.uint64(0x9E3779B97F4A7C15)))])
    return mixed(sums[words.bounds[1:]] - sums[words.bounds[:-1]])


def _spaced(lines: pa.Array, words: Words) -> pa.Array:
    """Lines with single spaces between their words and none around them."""
    data, bounds = text_bytes(lines)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts] = 1
    edges[words.stops] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    later = np.ones(len(words.starts), bool)
    later[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    kept[words.starts[later] - 1] = True
    offsets = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(lines), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])])


def _least(lines: pa.Array, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The lines that have a run of ``size`` bytes (16 at most), and the least hashes of their runs by ``count`` functions."""
    data, bounds = text_bytes(lines)
    full = np.flatnonzero(np.diff(bounds) >= size)
    if not len(full):
        return full, np.empty((0, count), np.uint64)
    runs = np.concatenate([data, np.zeros(16, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):  # eight bytes in a number
        runs = runs[:-width] | runs[width:] << np.uint64(8 * width)
    places = len(data) - size + 1
    first, rest = (min(size, 8), max(size - 8, 0))
    part = lambda at, width: runs[at : at + places] << np.uint64(64 - 8 * width)
    hashes = mixed(mixed(part(0, first)) + part(8, rest)) if rest else mixed(part(0, first))
    # Every other stretch lies between the last run of a line and the first one of the next.
    edges = np.stack([bounds[full], bounds[full + 1] - size + 1], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == places else edges
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    return full, np.stack([np.minimum.reduceat(hashes * factor, edges)[::2] for factor in factors], axis=1)


def _bands(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) for each key of each line that has a run."""
    full, least = _least(lines, RUN_BYTES, RUN_KEYS)
    few = np.flatnonzero(pc.binary_length(lines).to_numpy() <= FEW_BYTES)
    short, pairs = _least(lines.take(pa.array(few)), SHORT_RUN_BYTES, 2 * SHORT_RUN_KEYS)
    both = mixed(pairs[:, ::2]) + pairs[:, 1::2]
    keys = [mixed(x + np.arange(i, i + x.shape[1], dtype=np.uint64)).ravel() for i, x in ((0, least), (RUN_KEYS, both))]
    return np.concatenate([np.repeat(full, RUN_KEYS), np.repeat(few[short], SHORT_RUN_KEYS)]), np.concatenate(keys)


def _shortened(lines: pa.Array, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) for each short line and all that it becomes without one of its characters."""
    # One edit is too much for a pair of lines that both have less than 1 / EDITS characters.
    short = np.flatnonzero((size <= SHORT) & (size >= 1 / EDITS - 1))
    forms = [(i, x) for i, line in zip(short.tolist(), lines.take(pa.array(short)).to_pylist(), strict=True) for x in {line, *(line[:k] + line[k + 1 :] for k in range(len(line)))}]
    data, bounds = text_bytes(pa.array([x for _, x in forms], pa.string()))
    return np.array([i for i, _ in forms], np.int64), hashes_of(data, bounds[:-1], bounds[1:])


def _facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line with words: its place, a hash of its words in order, its characters, and keys of which near-equal lines
    share one.  A line that a slice of texts repeats has its keys once."""
    for batch in text_slices(batches):
        lines, row, number = _lines(batch.column("text"))
        words = words_of(lines)
        full = np.flatnonzero(np.diff(words.bounds))
        names = _names(words)[full]
        spaced = _spaced(lines, words).take(pa.array(full))
        size = pc.utf8_length(spaced).to_numpy().astype(np.int32)
        first = np.sort(np.unique(names, return_index=True)[1])
        once = spaced.take(pa.array(first))
        line, key = (np.concatenate(x) for x in zip(_bands(once), _shortened(once, size[first]), strict=True))
        order = np.argsort(first[line], kind="stable")
        bounds = np.searchsorted(first[line][order], np.arange(len(full) + 1)).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(bounds), pa.array(key[order].view(np.int64)))
        columns = [batch.column("doc_id").take(pa.array(row[full])), pa.array(number[full].astype(np.int32)), pa.array(names.view(np.int64)), pa.array(size), keys]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "id", "size", "keys"])


def _members(marks: np.ndarray):
    """Each line with each of its keys that is marked."""

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            line, key = pc.list_parent_indices(keys).to_numpy(), keys.flatten().to_numpy()
            found = marked(key.view(np.uint64), marks)
            lines = batch.select(["id", "size"]).take(pa.array(line[found]))
            yield pa.RecordBatch.from_arrays([*lines.columns, pa.array(key[found])], ["id", "size", "key"])

    return members


def _spelt(marks: np.ndarray):
    """Each distinct line of a slice of texts whose hash is marked, with single spaces, under its hash."""

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines, _, _ = _lines(batch.column("text"))
            words = words_of(lines)
            names, first = np.unique(_names(words), return_index=True)
            found = marked(names, marks)
            spaced = _spaced(lines, words).take(pa.array(first[found]))
            yield pa.RecordBatch.from_arrays([pa.array(names[found].view(np.int64)), spaced.cast(pa.string())], ["id", "line"])

    return spell


def _letters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of a string column as numbers, and the offsets at which its rows start and the last one ends."""
    data, bounds = text_bytes(lines)
    start = np.concatenate([(data & 0xC0) != 0x80, np.ones(3, bool)])
    data = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    at = np.flatnonzero(start[:-3])
    letters, inside = data[at], np.ones(len(at), bool)
    for k in (1, 2, 3):
        inside &= ~start[at + k]
        letters |= np.where(inside, data[at + k] << np.uint32(8 * k), np.uint32(0))
    return letters, np.searchsorted(at, bounds)


def _profiles(letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each row has runs of ``PROFILE_RUN`` characters, by the hash of the run."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(np.arange(len(letters)) + PROFILE_RUN <= bounds[1:][row])
    runs = np.zeros(len(whole), np.uint32)
    for k in range(PROFILE_RUN):
        runs = (runs ^ runs >> np.uint32(15)) * np.uint32(0x85EBCA6B) + letters[whole + k]
    runs = (runs ^ runs >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(21)
    return np.bincount(row[whole] << 11 | runs, minlength=(len(bounds) - 1) << 11).reshape(-1, 1 << 11)


def _comparable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines that may be alike, with the edits that they may have, and without what both begin and end with.

    An edit changes ``PROFILE_RUN`` runs of each line at most, so lines whose runs differ more are not alike.
    """
    parts = (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000))
    for batch in text_slices(parts, "x", 1 << 20):
        (x, x_bounds), (y, y_bounds) = (_letters(batch.column(c)) for c in ("x", "y"))
        most = (EDITS * np.maximum(np.diff(x_bounds), np.diff(y_bounds))).astype(np.int32)
        apart = np.abs(_profiles(x, x_bounds) - _profiles(y, y_bounds)).sum(axis=1)
        left = np.flatnonzero(apart <= 2 * PROFILE_RUN * most)
        batch = batch.take(pa.array(left))
        cut = []
        for i, a, b in zip(left.tolist(), batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
            u, v = x[x_bounds[i] : x_bounds[i + 1]], y[y_bounds[i] : y_bounds[i + 1]]
            n = min(len(u), len(v))
            start = int(np.argmax(np.append(u[:n] != v[:n], True)))
            n -= start
            end = int(np.argmax(np.append(u[::-1][:n] != v[::-1][:n], True)))
            cut.append((a[start : len(a) - end], b[start : len(b) - end]))
        texts = [pa.array([pair[k] for pair in cut], pa.string()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *texts, pa.array(most[left])], ["a", "b", "x", "y", "most"])


def line_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group lines that repeat, exactly or with small edits, and mark one of each group.

    Returns a row per line that has words: ``doc_id``, ``line_no`` (from 0), ``group_id``
    (equal for lines of a group) and ``kept`` (true for the first line of the group, by document and line).
    Lines are compared without case, punctuation and the values of digits.  Two different lines are linked if the edits
    between them are at most a tenth of the longer one.  Such lines are found by common runs of characters: nearly all
    if the edits lie together, as in a changed word, fewer if they are spread over the whole line.  Groups are
    all that links connect.  Null and empty texts and blank lines have no rows.  Repeated rows of documents
    keep one of their lines each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    lines = durable(texts.mapInArrow(_facts, "doc_id long, line_no int, id long, size int, keys array<long>"))
    places = lines.select("doc_id", "line_no", "id")
    # Most keys belong to one line alone and are left behind before lines are shuffled by key.
    keyed = lines.select("id", F.explode("keys").alias("key"))
    several = durable(keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("key"))
    shared = lines.select("id", "size", "keys").mapInArrow(_members(marks_of(several, "key")), "id long, size int, key long")
    members = durable(shared.join(several, "key").distinct())
    del shared, keyed, several
    release(docs.sparkSession)
    sizes = durable(members.select("id", "size").distinct())
    spelt = texts.select("text").mapInArrow(_spelt(marks_of(sizes, "id")), "id long, line string")
    spelt = durable(spelt.join(sizes, "id", "left_semi").groupBy("id").agg(F.min("line").alias("line")))

    def near(x: str, y: str) -> Column:
        return F.abs(F.col(f"{x}.size") - F.col(f"{y}.size")) <= EDITS * F.greatest(f"{x}.size", f"{y}.size")

    def confirm(pairs: DataFrame) -> DataFrame:
        release(docs.sparkSession)
        # Texts are only fetched for pairs whose lengths allow a link.
        for end in ("a", "b"):
            pairs = pairs.join(sizes.select(F.col("id").alias(end), F.struct("size").alias(f"of_{end}")), end)
        pairs = pairs.where(near("of_a", "of_b")).select("a", "b")
        both = pairs.join(spelt.select(F.col("id").alias("b"), F.col("line").alias("y")), "b").join(spelt.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
        close = both.select("a", "b", "x", "y").mapInArrow(_comparable, "a long, b long, x string, y string, most int")
        return close.where("levenshtein(x, y, most) >= 0").select("a", "b")

    groups = components(bucket_links(members.select("key", "id"), sizes, near, confirm))
    release(docs.sparkSession)
    labelled = places.join(groups, "id", "left").select("doc_id", "line_no", F.coalesce("component", "id").alias("group_id"))
    firsts = labelled.groupBy("group_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return labelled.join(firsts, "group_id").select("doc_id", "line_no", "group_id", (F.struct("doc_id", "line_no") == F.col("first")).alias("kept"))
