"""Score documents with a language model: a probabilistic suffix tree over words.

A word's probability depends on the words before it.  Contexts have different lengths: a longer one is kept only if
it predicts the corpus clearly better than the longest kept part of it, and each word is predicted by
the longest kept context that it follows.  What a context does not tell is left to the shorter one, down to plain
word counts, so every distribution is smooth.  The end of a document is a word too, and so is its start as
a context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.durable import durable, release
from tillsight.llm.marks import marked, marks_of
from tillsight.llm.words import Words, distinct_pairs, mixed, rows_of, text_slices, words_of

#: Contexts have at most this many words.
LONGEST = 4
#: Runs of words that occur less often in training texts are neither contexts nor stated to follow one.  The same for every
#: corpus: whether a context is kept is up to ``GAIN`` alone.
LEAST = 5
#: How many nats a context must save over the corpus, for each word that it states.
GAIN = 10.0
#: The most frequent words are scored where the text is; only the others are looked up by a join.
HEAD_WORDS = 200_000
#: So are the most frequent runs of words that the tree has a value for.
HEAD_RUNS = 2_000_000
#: Words and contexts are first counted over about this much text.
GATHER_BYTES = 16 << 20
#: Stand for the start and the end of a document.
START, END = np.uint64(0xA5A5A5A5A5A5A5A5), np.uint64(0x5A5A5A5A5A5A5A5A)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Runs of the tree are marked by the upper bits of their hashes and again by those that follow: few others meet both.
LOWER_BITS = np.uint64(27)


def _dealt(hashes: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Columns of rising ``hashes``, cut into a row of bytes for each of ``parts`` equal ranges of hashes."""
    part, first = np.unique((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
    bounds = np.append(first, len(hashes))
    packed = [pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((bounds * x.itemsize).astype(np.int32)), pa.py_buffer(x)]) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *packed], ["part", *columns])


def _summed(hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and the sum of its ``times``."""
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(hashes)
    first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    return order[first], np.add.reduceat(times[order].astype(np.int64), first)


def _grouped(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all distinct hashes, by rising hash but for its last bits, and how often each occurs.

    Numbers sort much faster than places do, so each hash gives its last bits to its place.  Where two hashes differ in
    those bits alone, either may come several times, with a part of its count each.
    """
    bits = np.uint64(len(hashes).bit_length())
    order = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(hashes)])
    return order[first].astype(np.int64), np.diff(np.append(first, len(hashes)))


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """What ``_dealt`` packed, of all rows."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _counted(parts: int):
    """Each distinct word of a slice of texts with its count in training texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=GATHER_BYTES):
            seen, times = np.unique(words_of(batch.column("text").filter(batch.column("training"))).hashes, return_counts=True)
            yield _dealt(seen, parts, {"word": seen, "times": times.astype(np.uint32)})

    return count


def _vocabulary(table: pa.Table) -> pa.Table:
    """Each word of a range of hashes once, with its count."""
    words = _column(table, "word", np.uint64)
    first, times = _summed(words, _column(table, "times", np.uint32))
    return pa.table({"word": words[first].view(np.int64), "times": times})


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All rows' tokens in a line, each row between a start and an end; and how many places each is from its start."""
    size = np.diff(words.bounds) + 2
    stops = np.cumsum(size)
    tokens = np.full(stops[-1] if len(stops) else 0, START)
    back = np.arange(len(tokens)) - np.repeat(stops - size, size)
    tokens[stops - 1] = END
    tokens[np.arange(len(words.hashes)) + 2 * rows_of(words) + 1] = words.hashes
    return tokens, back


def _joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of runs of tokens, from those of the runs without their last and without their first token."""
    return mixed(before * _STEP + after)


def _longer(runs: np.ndarray) -> np.ndarray:
    """Hashes of the runs that end at each place, from those of the runs that are one token shorter."""
    return np.concatenate([runs[:1], _joined(runs[:-1], runs[1:])])


def _followers(size: int, marks: np.ndarray, parts: int):
    """Count runs of ``size`` tokens, each as its context and the run without its first token, where ``marks`` has both:
    a run occurs no more often than any part of it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=GATHER_BYTES // 2):
            runs, back = _tokens(words_of(batch.column("text").filter(batch.column("training"))))
            for _ in range(size - 2):
                runs = _longer(runs)
            known = marked(runs, marks)
            last = np.flatnonzero(known[1:] & known[:-1] & (back[1:] >= size - 1)) + 1
            longer = _joined(runs[last - 1], runs[last])
            first, times = _grouped(longer)
            last = last[first]
            yield _dealt(longer[first], parts, {"context": runs[last - 1], "shorter": runs[last], "times": times.astype(np.uint32)})

    return count


def _frequent(table: pa.Table) -> pa.Table:
    """The runs of a range of hashes that occur at least ``LEAST`` times."""
    context, shorter = (_column(table, c, np.uint64) for c in ("context", "shorter"))
    runs = _joined(context, shorter)
    first, times = _summed(runs, _column(table, "times", np.uint32))
    first, times = first[times >= LEAST], times[times >= LEAST]
    return pa.table({"run": runs[first].view(np.int64), "context": context[first].view(np.int64), "shorter": shorter[first].view(np.int64), "times": times})


def _parts(frame: DataFrame) -> int:
    """Into how many ranges hashes are dealt: several for each task, so that tasks are even and hold little at once."""
    return 8 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _frequent_runs(texts: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """All runs of ``size`` tokens that occur at least ``LEAST`` times, whose shorter runs are ``known``."""
    counted = texts.mapInArrow(_followers(size, marks_of(known), _parts(texts)), "part int, context binary, shorter binary, times binary")
    return durable(counted.groupBy("part").applyInArrow(_frequent, "run long, context long, shorter long, times long"))


def grow_tree(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Grow the tree from training texts, from short contexts to long ones.

    ``words`` has the tokens that occur at least ``LEAST`` times: ``run`` (the hash), ``times`` and ``chance``.  Returns
    ``run``, ``times`` and ``value``.  The log10 probability of a text is the sum of its tokens' plain ones and of the
    values of all runs in it.  For, a kept context first leaves every word to the shorter one, at the share that it does
    leave; this is the context's value.  A word that it states has what is then missing as the value of context and
    word.  Each part of a run is as frequent as the run, so all shorter contexts state the word too.
    """
    known, values = words, []
    for size in range(2, LONGEST + 2):
        pairs = _frequent_runs(texts, known, size)
        release(texts.sparkSession)
        totals = known.select(F.col("run").alias("context"), F.col("times").alias("total"))
        sums = pairs.groupBy("context").agg(F.sum("times").alias("seen"), F.count("*").alias("kinds")).join(totals, "context")
        sums = sums.withColumn("left", (F.col("total") - F.col("seen") + F.col("kinds")) / (F.col("total") + F.col("kinds")))
        before = known.select(F.col("run").alias("shorter"), F.col("chance").alias("before"))
        stated = pairs.join(before, "shorter").join(sums, "context")
        stated = durable(stated.withColumn("now", F.col("times") / (F.col("total") + F.col("kinds")) + F.col("left") * F.col("before")).drop("shorter"))
        saved = stated.groupBy("context").agg(F.sum(F.col("times") * F.ln(F.col("now") / F.col("before"))).alias("saved"), *[F.first(c).alias(c) for c in ("total", "seen", "kinds", "left")])
        kept = durable(saved.where(F.col("saved") + (F.col("total") - F.col("seen")) * F.ln("left") >= GAIN * F.col("kinds")).select("context", "total", "left"))
        stated = stated.join(kept.select("context", F.lit(True).alias("kept")), "context", "left")
        known = durable(stated.select("run", "times", F.when(F.col("kept"), F.col("now")).otherwise(F.col("before")).alias("chance"), F.when(F.col("kept"), F.log10(F.col("now") / F.col("before") / F.col("left"))).alias("value")))
        values += [kept.select(F.col("context").alias("run"), F.col("total").alias("times"), F.log10("left").alias("value")), known.where("value is not null").select("run", "times", "value")]
    return durable(reduce(DataFrame.unionByName, values).groupBy("run").agg(F.max("times").alias("times"), F.sum("value").alias("value")))


class Tree(NamedTuple):
    """The most frequent runs by hash in rising order, with their values; two kinds of marks of all runs; and whether there are others."""

    runs: np.ndarray
    values: np.ndarray
    marks: tuple[np.ndarray, np.ndarray]
    more: bool


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where in a rising list of hashes those with each value of the upper 21 bits start."""
    return np.searchsorted(ordered, np.arange(1 << 21, dtype=np.uint64) << np.uint64(43)).astype(np.int32)


def _member(values: np.ndarray, ordered: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in a rising list of hashes, and where.  Few hashes share their upper bits, so few steps lead there."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    last = len(ordered) - 1
    place = np.minimum(starts[values >> np.uint64(43)], last)
    left = np.flatnonzero(ordered[place] < values)
    while len(left := left[place[left] < last]):
        place[left] += 1
        left = left[ordered[place[left]] < values[left]]
    return ordered[place] == values, place


def _valued(tree: Tree, starts: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of each row's values of frequent runs; and the row and hash of each other run that may have a value."""
    runs, back = _tokens(words)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds) + 2)
    total, rows, others = np.zeros(len(words.bounds) - 1), [], []
    for size in range(1, LONGEST + 2):
        at = np.flatnonzero(marked(runs, tree.marks[0]) & (back >= size - 1))
        at = at[marked(runs[at] << LOWER_BITS, tree.marks[1])]
        hit, place = _member(runs[at], tree.runs, starts)
        total += np.bincount(row[at[hit]], tree.values[place[hit]], len(total))
        if tree.more:
            rows.append(row[at[~hit]])
            others.append(runs[at[~hit]])
        runs = _longer(runs)
    return total, np.concatenate([np.empty(0, np.int64), *rows]), np.concatenate([np.empty(0, np.uint64), *others])


def _listed(row: np.ndarray, hashes: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` rows, its distinct hashes and how often it has them."""
    row, hashes, times = distinct_pairs(row, hashes)
    bounds = pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"]))


_LIST = "array<struct<hash: long, times: long>>"
_SCORED = f"doc_id long, print long, n_tokens long, n_known long, base double, score double, rest {_LIST}, runs {_LIST}"


def _scored(tree: Tree, head: np.ndarray, values: np.ndarray, end: tuple[int, float, float]):
    """Sum up the frequent words and runs of each text, and list the others."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_starts, run_starts = _starts(head), _starts(tree.runs)
        for batch in text_slices(batches):
            words, n = words_of(batch.column("text")), batch.num_rows
            row = rows_of(words)
            hit, place = _member(words.hashes, head, head_starts)
            known, base, plain = (np.bincount(row[hit], v[place[hit]], n) for v in values)
            value, run_row, runs = _valued(tree, run_starts, words)
            prints = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * (np.arange(len(row), dtype=np.uint64) | np.uint64(1)))])
            columns = [
                batch.column("doc_id"),
                pa.array((prints[words.bounds[1:]] - prints[words.bounds[:-1]]).view(np.int64)),
                pa.array(np.diff(words.bounds) + 1),
                pa.array((known + end[0]).astype(np.int64)),
                pa.array(base + end[1]),
                pa.array(plain + end[2] + value),
                _listed(row[~hit], words.hashes[~hit], n),
                _listed(run_row, runs, n),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "n_tokens", "n_known", "base", "score", "rest", "runs"])

    return score


def _most_frequent(frame: DataFrame, rows: int) -> pa.Table:
    """The rows with the highest ``times``: all down to the lowest that leaves at most ``rows`` of them.

    There are few different ``times``, so they are counted first, and no task sends rows that are then dropped.
    """
    counts = sorted(frame.groupBy("times").agg(F.count("*").alias("n")).toArrow().to_pylist(), key=lambda x: -x["times"])
    fit = np.cumsum([x["n"] for x in counts]) <= rows
    return frame.where(F.col("times") >= counts[fit.sum() - 1]["times"] if fit.any() else F.lit(False)).toArrow()


def language_scores(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under the model and under plain word counts.

    ``training`` is an SQL condition on the columns of ``docs``: rows where it is true teach the model, all
    rows are scored.  Returns a row per row of ``docs``: ``doc_id``, ``n_tokens`` (words, and one for the end),
    ``n_known`` (tokens seen in training), ``train_tokens`` (all of those), ``base_score`` (the sum of
    log10((c + 0.5) / (N + 0.5 (V + 1))) for a token seen c times among N tokens of V kinds) and ``score``.
    Null and empty texts consist of their end alone.  Without training rows every token is unseen.

    Plain counts give a seen word (c - 0.5) / N.  What that leaves is spread over unseen words, taken to be as many
    as were seen once.  Words are counted over all training texts.  The most frequent ones are scored in place; a
    document's other words are joined with the vocabulary, so that neither has to fit into one task.  The same
    holds for runs of words and the tree.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    counted = texts.select("text", "training").mapInArrow(_counted(_parts(texts)), "part int, word binary, times binary")
    vocabulary = durable(counted.groupBy("part").applyInArrow(_vocabulary, "word long, times long"))
    ends = texts.where("training").count()
    total, kinds, once = vocabulary.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*"), F.count_if(F.col("times") == 1)).first()
    total, kinds = total + ends, kinds + bool(ends)

    def values(times: np.ndarray) -> np.ndarray:
        plain = np.where(times > 0, times - 0.5, 0.5 * max(1, kinds) / max(1, once)) / max(1, total)
        return np.stack([times > 0, np.log10((times + 0.5) / (total + 0.5 * (kinds + 1))), np.log10(np.minimum(plain, 1.0))])

    frequent = _most_frequent(vocabulary, HEAD_WORDS)
    order = np.argsort(frequent.column("word").to_numpy().view(np.uint64))
    head, times = frequent.column("word").to_numpy().view(np.uint64)[order], frequent.column("times").to_numpy()[order]
    tokens = vocabulary.where(F.col("times") >= LEAST).select(F.col("word").alias("run"), "times", ((F.col("times") - 0.5) / float(max(1, total))).alias("chance"))
    if ends >= LEAST:
        edges = [(int(x.view(np.int64)), ends, (ends - 0.5) / total) for x in (START, END)]
        tokens = tokens.unionByName(docs.sparkSession.createDataFrame(edges, "run long, times long, chance double"))
    grown = grow_tree(texts.select("text", "training"), tokens)
    first = _most_frequent(grown, HEAD_RUNS)
    runs = first.column("run").to_numpy().view(np.uint64)
    by_run = np.argsort(runs)
    marks = marks_of(grown), marks_of(grown.select(F.shiftleft("run", int(LOWER_BITS)).alias("run")))
    tree = Tree(runs[by_run], first.column("value").to_numpy()[by_run], marks, grown.count() > len(runs))
    del counted
    release(docs.sparkSession)
    unseen, end = values(np.array([0]))[:, 0], values(np.array([ends]))[:, 0]

    scored = durable(texts.select("doc_id", "text").mapInArrow(_scored(tree, head, values(times), tuple(end)), _SCORED))
    rare = scored.select("doc_id", "print", F.explode("rest").alias("x")).select("doc_id", "print", F.col("x.hash").alias("word"), F.col("x.times").alias("n"))
    seen = F.col("times").isNotNull()
    plain = F.when(seen, F.log10((F.col("times") - 0.5) / float(max(1, total)))).otherwise(float(unseen[2]))
    base = F.log10((F.coalesce("times", F.lit(0)) + 0.5) / (total + 0.5 * (kinds + 1)))
    found = rare.join(vocabulary, "word", "left").select("doc_id", "print", F.lit(0).alias("rows"), F.lit(0).alias("n_tokens"), (F.col("n") * seen.cast("long")).alias("n_known"), (F.col("n") * base).alias("base"), (F.col("n") * plain).alias("score"))
    runs = scored.select("doc_id", "print", F.explode("runs").alias("x")).select("doc_id", "print", F.col("x.hash").alias("run"), F.col("x.times").alias("n"))
    none = [F.lit(0).alias(c) for c in ("rows", "n_tokens", "n_known", "base")]
    valued = runs.join(grown, "run").select("doc_id", "print", *none, (F.col("n") * F.col("value")).alias("score"))
    whole = scored.select("doc_id", "print", F.lit(1).alias("rows"), "n_tokens", "n_known", "base", "score")
    # Repeated rows are summed up together and parted again.
    joined = whole.unionByName(found).unionByName(valued).groupBy("doc_id", "print").agg(*[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base", "score")])
    each = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    share = lambda c: (F.col(c) / F.col("rows")).cast("long").alias(c)
    return each.select("doc_id", share("n_tokens"), share("n_known"), F.lit(total).cast("long").alias("train_tokens"), (F.col("base") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score"))
