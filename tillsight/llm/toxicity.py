"""Grade how toxic documents are: cumulative-link ordinal regression on words and how they begin.

Grades are whole numbers from 0 upwards.  The chance that a document's grade is above k is
logistic(score - threshold k): all thresholds share one set of word weights, and they rise with k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.durable import durable
from tillsight.llm.words import Words, distinct_pairs, hashes_of, rows_of, text_slices, words_of

#: At most this many graded documents, chosen by hash, are used for fitting.
GRADED_ROWS = 20_000
#: In languages with compounds and endings, the telling part of a word is often how it begins.
STEM_BYTES = (4, 5, 6, 7, 8)
#: Words and stems count as features if this many graded documents hold them and their tie to the grade is this
#: many standard deviations from chance.
LEAST_DOCUMENTS, LEAST_Z = 4, 5.0
PENALTY, STEPS, RATE = 1e-4, 600, 0.1
_FOLD = np.uint64(44)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class OrdinalModel(NamedTuple):
    """Hashes of the feature words in rising order, their weights, and the rising thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """The mean grade at each score: the sum of the chances to be above each threshold."""
        return _logistic(scores[:, None] - self.thresholds).sum(axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) for each word, and for each beginning of it that has one of the stem lengths."""
    row = rows_of(words)
    rows, found = [row], [words.hashes]
    for size in STEM_BYTES:
        longer = words.stops - words.starts > size
        starts = words.starts[longer]
        rows.append(row[longer])
        found.append(hashes_of(words.data, starts, starts + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(found)


def _held(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) for each distinct feature of each row."""
    return distinct_pairs(*_features(words_of(texts)))[:2]


def _tallied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct feature of a slice of graded texts, with its number of texts and the sum of their grades."""
    for batch in text_slices(batches):
        row, found = _held(batch.column("text"))
        features, place, documents = np.unique(found, return_inverse=True, return_counts=True)
        grades = np.bincount(place, batch.column("grade").to_numpy()[row], len(features))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (features.view(np.int64), documents, grades)], ["feature", "documents", "grades"])


def telling_features(taught: DataFrame) -> np.ndarray:
    """The features that tell something about the ``grade`` of a ``text``, in rising order.

    They are counted and judged on the executors; only those few that pass reach the driver.
    """
    total, mean, variance = taught.agg(F.count("*"), F.coalesce(F.avg("grade"), F.lit(0.0)), F.coalesce(F.var_pop("grade"), F.lit(0.0))).first()
    counted = taught.mapInArrow(_tallied, "feature long, documents long, grades double")
    counted = counted.groupBy("feature").agg(F.sum("documents").alias("documents"), F.sum("grades").alias("grades"))
    spread = F.col("documents") * variance * (1 - F.col("documents") / max(1, total))
    z = (F.col("grades") - F.col("documents") * mean) / F.sqrt(F.greatest(spread, F.lit(1e-12)))
    chosen = counted.where((F.col("documents") >= LEAST_DOCUMENTS) & (F.abs(z) >= LEAST_Z)).select("feature").toArrow()
    return np.sort(chosen.column("feature").to_numpy().view(np.uint64))


def _places(known: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each graded text, the places in ``known`` of the features that it holds."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, found = _held(batch.column("text"))
            place = np.searchsorted(known, found)
            hit = np.append(known, np.uint64(0))[place] == found
            hit &= place < len(known)
            bounds = np.searchsorted(row[hit], np.arange(batch.num_rows + 1)).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(bounds), pa.array(place[hit].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), held], ["grade", "held"])

    return places


def fit(taught: DataFrame) -> OrdinalModel:
    """Fit word weights and thresholds to texts with a ``grade`` by penalised maximum likelihood."""
    known = telling_features(taught)
    rows = taught.mapInArrow(_places(known), "grade int, held array<int>").toArrow()
    grades, held = rows.column("grade").to_numpy(), rows.column("held").combine_chunks()
    row = np.repeat(np.arange(len(grades)), pc.list_value_length(held).to_numpy(zero_copy_only=False))
    feature = held.flatten().to_numpy()

    levels = np.arange(1, int(grades.max(initial=0)) + 1)
    above = np.clip([(grades >= k).mean() for k in levels], 1e-6, 1 - 1e-6)
    # Thresholds are a first one and the logs of the steps to the next ones, which keeps them in order.
    first = np.log(1 / above - 1)
    values = np.concatenate([np.zeros(len(known)), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = len(known)
    for step in range(1, STEPS + 1 if len(levels) else 1):
        thresholds = _thresholds(values[n:])
        scores = np.bincount(row, values[feature], len(grades))
        edges = np.concatenate([np.ones((len(grades), 1)), _logistic(scores[:, None] - thresholds), np.zeros((len(grades), 1))], axis=1)
        at = np.arange(len(grades)), grades.astype(int)
        chance = np.maximum(edges[at] - edges[at[0], at[1] + 1], 1e-12)
        slope = edges * (1 - edges)
        by_edge = np.zeros_like(edges)
        by_edge[at] += slope[at] / chance
        by_edge[at[0], at[1] + 1] -= slope[at[0], at[1] + 1] / chance
        by_threshold = by_edge[:, 1:-1].mean(axis=0)
        by_step = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(values[n + 1 :])])
        gradient = np.concatenate([PENALTY * values[:n] - np.bincount(feature, by_edge.sum(axis=1)[row], n) / len(grades), by_step])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(known, values[:n], _thresholds(values[n:]))


def _thresholds(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([values[:1], np.exp(values[1:])]))


def _severity(model: OrdinalModel) -> Callable[[Column], Column]:
    maybe = np.zeros(1 << 20, bool)
    maybe[model.words >> _FOLD] = True

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            row, found = _features(words_of(batch.column("text")))
            hits = np.flatnonzero(maybe[found >> _FOLD])
            place = np.minimum(np.searchsorted(model.words, found[hits]), len(model.words) - 1)
            known = model.words[place] == found[hits]
            pairs = np.unique(row[hits][known] * len(model.words) + place[known])
            out.append(model.expected(np.bincount(pairs // max(1, len(model.words)), model.weights[pairs % max(1, len(model.words))], batch.num_rows)))
        return pa.array(np.concatenate(out))

    return severity


def _plain(text: str | Column) -> Column:
    """Lower case, with punctuation as spaces, so that a word counts as itself wherever it stands."""
    return F.translate(F.lower(text), _PUNCTUATION, " " * len(_PUNCTUATION))


def with_severity(docs: DataFrame, graded: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade of each text, learnt from the documents that have a grade.

    ``graded`` has ``doc_id`` and ``grade``; rows where either is null teach nothing, and of several grades of
    one document the highest counts.  A repeated document teaches once per row, and its rows get the same severity.
    Null and empty texts get the severity of a text without any telling word.  Without graded documents, or if all
    have grade 0, every severity is 0.  An existing column ``severity`` is replaced.  At most ``GRADED_ROWS`` graded documents are used for fitting; all documents are scored, in full.
    """
    clean = graded.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    sample = clean.orderBy(F.xxhash64("doc_id"), "doc_id").limit(GRADED_ROWS)
    taught = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "doc_id")
    # Distinct words are enough, and far shorter than texts with many repeats.
    words = F.array_join(F.array_distinct(F.split(_plain("text"), r"\s+")), " ")
    model = fit(durable(taught.select("grade", words.alias("text"))))
    return docs.withColumn("severity", _severity(model)(_plain(text_column)))
