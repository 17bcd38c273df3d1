"""The live transaction feed: generated sales with consecutive ids, as a stream.

A ``rate-micro-batch`` source yields a gap-free row index per micro-batch; each
index becomes a transaction with the batch generator's draws for the same id and
seed and the zone-less time of the micro-batch that produced it.  The source's
offsets live in the query checkpoint, so a restart resumes after the last
committed index: no id is repeated or skipped.  The caller's trigger sets the
pace (one row every two seconds is ``rows_per_batch=1`` with a 2-second
``processingTime`` trigger).
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.generate import with_transaction_fields


def transaction_feed(
    spark: SparkSession,
    start_id: int,
    products: DataFrame,
    rows_per_batch: int = 1,
    count: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Streaming frame of generated transactions, ids from ``start_id``.

    With ``count`` only the first ``count`` ids are ever emitted; later
    micro-batches are empty, so the target holds exactly ``count`` rows.
    """
    partitions = max(1, min(rows_per_batch, spark.sparkContext.defaultParallelism))
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("numPartitions", partitions)
        .load()
    )
    if count is not None:
        ticks = ticks.where(F.col("value") < F.lit(int(count)))
    return with_transaction_fields(
        ticks, F.col("value"), start_id, products, F.localtimestamp(), seed
    )


def start_feed(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the feed to the Parquet table at ``target`` (exactly once per id)."""
    writer = feed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if name:
        writer = writer.queryName(name)
    return writer.start(target)


def emitted_rows(query: StreamingQuery) -> int:
    """Index reached by the feed's source in its last completed micro-batch."""
    progress = query.lastProgress
    if progress is None:
        return 0
    sources = json.loads(progress.json).get("sources") or []
    end = sources[0].get("endOffset") if sources else None
    if isinstance(end, str):
        end = json.loads(end)
    return int(end.get("offset", 0)) if isinstance(end, dict) else 0


def run_until(query: StreamingQuery, rows: int, timeout: float = 600.0, poll: float = 0.2) -> None:
    """Wait until the feed has passed ``rows`` ids (or fails), then stop it."""
    deadline = time.monotonic() + timeout
    try:
        while emitted_rows(query) < rows:
            if query.exception() is not None:
                raise query.exception()
            if not query.isActive:
                break
            if time.monotonic() > deadline:
                raise TimeoutError(f"feed reached {emitted_rows(query)} of {rows} rows")
            time.sleep(poll)
    finally:
        query.stop()
