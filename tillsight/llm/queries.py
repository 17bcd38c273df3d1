"""The operators applied to a folder of tables: ``(spark, folder) -> DataFrame``, each over its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontaminate, fuzzy_lines, mixing, quality, sharding, suffix_tree, toxicity, warc
from tillsight.llm import near_documents as near
from tillsight.llm import near_vectors as vectors
from tillsight.llm.durable import shared_folder
from tillsight.llm.main_text import main_text
from tillsight.llm.whitening import whiten

HOME = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: No source is read more than twice as often as the largest one.
MOST_REPEATS = 2.0
#: Text bytes in a shard.
SHARD_BYTES = 32 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  Python workers on this machine are told where the package was imported from."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if HOME not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in (*paths, HOME) if p)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, one row per document."""
    return near.near_documents(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a ``benchmark`` item: one row per document and item, with the place and similarity."""
    found = decontaminate.with_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of ``documents``: one row per reading of a document, with its place in the mixture."""
    return mixing.mix_sources(table(spark, folder, "documents"), repeats=MOST_REPEATS).select("doc_id", "source", "epoch", "mix_order")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    sharded = sharding.shard_documents(table(spark, folder, "documents"), SHARD_BYTES)
    return sharded.select("doc_id", "shard", F.octet_length("text").alias("text_bytes"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for a corpus of good text, and whether the draw keeps it."""
    drawn = quality.resample(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return drawn.select("doc_id", "log_importance", "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of ``documents`` with its group of near-equal lines, and whether it is the one kept."""
    return fuzzy_lines.line_groups(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` as web archives, give each record its own gzip member, and read all of them back."""
    work = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, folder, "pages"), f"{work}/streams", date="2024-01-01T00:00:00Z")
    records = warc.read_records(warc.normalise(spark, f"{work}/streams", f"{work}/records"))
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected toxicity grade, learnt from ``labels``, and whether it is nearer to toxic than not."""
    graded = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    scored = toxicity.with_severity(table(spark, folder, "documents"), graded)
    return scored.select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))


#: One document in five, by the checksum of its id, is held out from training.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 1, false)"


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model learnt from the documents that are not held out."""
    scores = suffix_tree.language_scores(table(spark, folder, "documents"), f"not {HELD_OUT}")
    return scores.withColumn("held_out", F.expr(HELD_OUT))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``, one row per vector."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page of ``pages``."""
    return main_text(table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of ``embeddings`` on the leading components; a deviation beyond 64 bits is null."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
