"""From raw documents to training shards: judge quality, drop near duplicates and leaks, mix sources, shard.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables ``labels`` and ``benchmark``, and
returns the documents that go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontaminate import with_leaks
from tillsight.llm.durable import shared_folder
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_documents import without_near_duplicates
from tillsight.llm.quality import resample
from tillsight.llm.queries import MOST_REPEATS, SHARD_BYTES, table
from tillsight.llm.sharding import shard_documents


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return resample(docs, table(spark, folder, "labels")).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return with_leaks(docs, table(spark, folder, "benchmark")).where("size(leaks) = 0").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice, to raise the sources' weights."""
    return mix_sources(docs, repeats=MOST_REPEATS).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the name of their shard."""
    return shard_documents(docs, SHARD_BYTES)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs = table(spark, folder, "documents")
    work = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
