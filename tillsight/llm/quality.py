"""Keep the documents that read like good ones: importance resampling with hashed n-gram models.

Two bags of hashed words and word pairs are counted: one over documents known to be good, one over all
documents.  A document's log importance is the sum of the log ratios of its n-grams under the two models,
over the square root of their number: by chance alone, a sum strays that far from its mean.  Adding Gumbel
noise and taking the k highest draws k documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.durable import durable
from tillsight.llm.words import Words, mixed, rows_of, text_slices, words_of

BUCKETS = 1 << 15
#: At most this many labelled documents teach the target model and set k.
LABELLED_ROWS = 20_000
#: Log importance is divided by this before the draw.  The lower, the closer the draw keeps to the ranking.
TEMPERATURE = 0.02
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all neighbouring pairs within a row, and the row of each."""
    row = rows_of(words)
    pairs = mixed(words.hashes[:-1] * _PAIR + words.hashes[1:])[row[:-1] == row[1:]] if len(row) else words.hashes
    return np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS), np.concatenate([row, row[:-1][row[:-1] == row[1:]]])


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    good, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for batch in text_slices(batches):
        grams, row = _ngrams(words_of(batch.column("text")))
        every += np.bincount(grams.astype(np.int64), minlength=BUCKETS)
        chosen = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)[row]
        good += np.bincount(grams[chosen].astype(np.int64), minlength=BUCKETS)
    kinds = (np.arange(BUCKETS), good.astype(np.int64), every.astype(np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in kinds], ["bucket", "good", "every"])


def _importance(ratios: np.ndarray) -> object:
    @F.arrow_udf("double")
    def importance(texts: pa.Array) -> pa.Array:
        out = []
        for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            grams, row = _ngrams(words_of(batch.column("text")))
            total = np.bincount(row, weights=ratios[grams.astype(np.int64)], minlength=batch.num_rows)
            out.append(total / np.sqrt(np.maximum(1, np.bincount(row, minlength=batch.num_rows))))
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return importance


def log_ratios(docs: DataFrame, good: Column) -> np.ndarray:
    """Per bucket, the log of its smoothed share in the good documents over its share in all of them."""
    counted = docs.select("text", good.alias("good")).mapInArrow(_counts, "bucket long, good long, every long")
    table = np.zeros((2, BUCKETS))
    for bucket, a, b in counted.groupBy("bucket").agg(F.sum("good"), F.sum("every")).toLocalIterator():
        table[:, bucket] = a, b
    return np.diff(np.log((table[::-1] + 0.5) / (table[::-1].sum(axis=1, keepdims=True) + 0.5 * BUCKETS)), axis=0)[0]


def kth_highest(frame: DataFrame, column: str, k: int) -> int:
    """The k-th highest value of a long column of numbers from 0 to 2**48, found by counting digits of 16 bits."""
    prefix = 0
    for shift in (32, 16, 0):
        digits = frame.where(F.shiftright(column, shift + 16) == prefix).groupBy((F.shiftright(column, shift) % 65536).alias("digit")).count()
        for digit, n in sorted(digits.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        prefix = prefix * 65536 + digit
    return prefix


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Mark the documents that importance resampling keeps: adds ``log_importance`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).  ``keep`` is the number of documents to draw.
    Without it, as many are drawn as reach the log importance that best tells good labelled documents from
    others.  Null and empty texts have a log importance of 0.  Documents that tie with the last one drawn are
    kept too.  Without a good document to learn from nothing can be judged, and everything is kept; so it is where
    ``keep`` is not given and the labels not learnt from do not hold both good and other documents.  An empty table gives
    no rows.  Existing columns of the two names are replaced.

    Both models count whole texts; the model of all documents covers every row.  At most ``LABELLED_ROWS``
    labels, chosen by hash, are used, so that they can be sent to all executors.
    """
    # One half of the labels teaches the model, the other half shows where good documents end.
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS).collect()
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame([(r.doc_id, float(r.quality), i % 2) for i, r in enumerate(sample)], "known_id long, known double, held int"))
    texts = docs.select(F.col(id_column).alias("known_id"), F.col("text")).join(known, "known_id", "left")
    learnt = F.coalesce((F.col("known") > 0) & (F.col("held") == 0), F.lit(False))
    if not any(r.quality > 0 for r in sample[::2]) or texts.where(learnt).isEmpty():
        return docs.withColumns({"log_importance": F.lit(0.0), "kept": F.lit(True)})
    importance = _importance(log_ratios(texts, learnt))
    scores = durable(texts.select("known_id", "known", "held", importance("text").alias("score")).withColumn("drawn", _drawn(F.col("score"), F.col("known_id"), seed)))
    if keep is None:
        tested = scores.where("held = 1").select("score", "known").toPandas()
        if (tested["known"] > 0).nunique() < 2:
            return docs.withColumns({"log_importance": importance("text"), "kept": F.lit(True)})
        keep = scores.where(F.col("score") >= _best_limit(tested)).count()
    if keep <= 0:
        return docs.withColumns({"log_importance": importance("text"), "kept": F.lit(False)})
    limit = kth_highest(scores, "drawn", min(keep, scores.count())) if keep < scores.count() else 0
    scored = docs.withColumn("log_importance", importance("text"))
    return scored.withColumn("kept", _drawn(F.col("log_importance"), F.col(id_column), seed) >= limit)


def _drawn(score: Column, key: Column, seed: int) -> Column:
    """Score plus Gumbel noise that depends on the row's id only, in thousandths, as a number from 0 to 2**48."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    noisy = F.round((score / TEMPERATURE - F.log(-F.log(uniform))) * 1000).cast("long") + (1 << 47)
    return F.greatest(F.lit(0), F.least(F.lit((1 << 48) - 1), noisy))


def _best_limit(known) -> float:
    """The lowest score that parts good from other labelled documents almost as well as the best one does."""
    order = np.argsort(-known["score"].to_numpy(), kind="stable")
    score, good = known["score"].to_numpy()[order], known["known"].to_numpy()[order] > 0
    gain = np.cumsum(good) / max(1, good.sum()) - np.cumsum(~good) / max(1, (~good).sum())
    last = int(np.flatnonzero(gain >= gain.max() - 0.01)[-1])
    return float(score[last : last + 2].mean())
