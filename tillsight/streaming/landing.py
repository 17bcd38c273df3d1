"""Loading landing files exactly once, by file name, across runs and restarts.

The loader is a file-source stream with an available-now trigger: each run picks
up the files not yet recorded in the checkpoint, appends their rows to the target
through the file sink, and stops.  The checkpoint is the ledger of loaded files,
first run included, and the sink's own log makes each batch's files visible
atomically.  The target folder belongs to the sink: read it with
``spark.read.parquet`` (which honours the sink's log) and never append to it by
other means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillsight.sources.fs import ANY_FILE_AGE, has_data_files


def load_new_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the rows of landing files not loaded before into ``target``, then stop.

    Files load whatever their modification time, so the checkpoint keeps the name of every file loaded.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.load(landing)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_loaded(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows loaded so far (empty before the first file arrives)."""
    if not has_data_files(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)
