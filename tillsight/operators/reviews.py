"""Customer reviews in pieces: keeping the pieces up to date, and searching them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_WORDS = 60
NUMBERED_APART = 1 << 16
"""New pieces are numbered in so many groups at once."""
BROADCAST_WORDS = 100_000
"""Up to so many distinct searched words are sent to all tasks."""


def review_pieces(reviews: DataFrame) -> DataFrame:
    """Each review cut into pieces of ``PIECE_WORDS`` words; NULL and blank reviews have none."""
    words = F.filter(F.split("review", r"[\x09-\x0D ]+"), lambda word: word != "")
    cut = reviews.select("review_id", "franchiseid", "review_date", words.alias("words")).where(F.size("words") > 0)
    last = F.floor((F.size("words") - 1) / PIECE_WORDS).cast("int")
    piece = lambda i: F.array_join(F.slice("words", i * PIECE_WORDS + 1, PIECE_WORDS), " ")
    texts = F.transform(F.sequence(F.lit(0), last), piece)
    uri = F.concat(F.lit("rv://reviews/"), F.col("franchiseid").cast("string"), F.lit("/"), F.col("review_id").cast("string"))
    return cut.select(
        "review_id", "franchiseid", "review_date", F.posexplode(texts).alias("chunk_index", "chunked_text"), uri.alias("review_uri")
    )


def refreshed_chunks(reviews: DataFrame, chunks: DataFrame) -> DataFrame:
    """The chunk table brought up to date with the reviews.

    A piece that ``chunks`` already has for its review and place keeps its ``chunk_id``, the smallest if several; others get new
    ids above all present ones.  Rows of changed or removed reviews go, and repeated ones stay once.

    New pieces are numbered in many groups side by side: group g takes every ``NUMBERED_APART``-th id.  The ids
    depend on the rows alone, so a repeated task gives them again.
    """
    largest = chunks.agg(F.max("chunk_id")).first()[0] or 0
    place = ["review_id", "chunk_index", "chunked_text"]
    known = chunks.groupBy(*place).agg(F.min("chunk_id").alias("known_id"))
    pieces = review_pieces(reviews).join(known, place, "left")
    group = F.pmod(F.xxhash64("review_id"), F.lit(NUMBERED_APART))
    order = Window.partitionBy(group, F.col("known_id").isNull()).orderBy("review_id", "chunk_index")
    new_id = F.lit(largest) + 1 + group + (F.row_number().over(order) - 1).cast("bigint") * NUMBERED_APART
    return pieces.withColumn("chunk_id", F.coalesce("known_id", new_id)).select(
        "chunk_id", "review_id", "franchiseid", "review_date", "chunk_index", "chunked_text", "review_uri"
    )


def words_in(text: str) -> Column:
    """All words of a text in lower case: runs of letters, marks and numbers.  NULL has none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.array().cast("array<string>"))


def search_reviews(tx: DataFrame, chunks: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` review pieces for each product sold, by BM25 (k1 = 1.2, b = 0.75).

    Product names that differ in case or outer spaces are one search.  Equal scores are ordered by ``chunk_id``.  Only words that
    are searched for leave the task that reads a piece.
    """
    searches = tx.select(F.trim(F.lower("product")).alias("search")).where("search is not null").distinct()
    terms = searches.select("search", F.explode(F.array_distinct(words_in("search"))).alias("word"))
    searched = terms.select("word").distinct()
    if searched.count() <= BROADCAST_WORDS:
        searched = F.broadcast(searched)

    pieces = chunks.dropDuplicates(["chunk_id"]).select("chunk_id", words_in("chunked_text").alias("words"))
    total, mean = pieces.agg(F.count("*"), F.avg(F.size("words"))).first()
    found = pieces.select("chunk_id", F.size("words").alias("length"), F.explode("words").alias("word")).join(searched, "word")
    found = found.groupBy("word", "chunk_id", "length").agg(F.count("*").alias("f"))
    holding = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.ln(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean or 1.0))
    weighed = found.join(holding, "word").select("word", "chunk_id", (rarity * weight).alias("weight"))
    scored = weighed.join(terms, "word").groupBy("search", "chunk_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "chunk_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).select("search", "rank", "chunk_id", "score")


SEARCH_REVIEWS_SQL = r"""
WITH p AS (SELECT chunk_id, regexp_extract_all(lower(any_value(chunked_text)), '[\p{L}\p{M}\p{N}]+') AS words
           FROM media_gold_reviews_chunked GROUP BY chunk_id),
     a AS (SELECT count(*) AS total, avg(coalesce(len(words), 0)) AS mean FROM p),
     f AS (SELECT chunk_id, len(words) AS length, word, count(*) AS f FROM p, unnest(words) AS u(word) GROUP BY ALL),
     n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
     s AS (SELECT DISTINCT trim(lower(product), ' ') AS search FROM sales_transactions WHERE product IS NOT NULL),
     t AS (SELECT DISTINCT search, word FROM s, unnest(regexp_extract_all(search, '[\p{L}\p{M}\p{N}]+')) AS u(word)),
     r AS (SELECT search, chunk_id,
                  round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
           FROM t JOIN f USING (word) JOIN n USING (word), a GROUP BY ALL)
SELECT search, (row_number() OVER w)::INTEGER AS rank, chunk_id, score
FROM r WINDOW w AS (PARTITION BY search ORDER BY score DESC, chunk_id) QUALIFY rank <= 10
"""
