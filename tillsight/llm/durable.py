"""Cut a lineage by writing it to the cluster's shared checkpoint folder; broadcast only what is known to be small."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session: ``spark.checkpoint.dir``, or a temporary folder on a single machine."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


def durable(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and go on from there, so that a lost executor costs no earlier work."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def release(spark: SparkSession) -> None:
    """Free the disk of frames that nothing refers to any more.

    Spark deletes their shuffle files, and their checkpoints if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is
    set, once its driver collects garbage.  A driver with little to do may not come to that before disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def small_side(frame: DataFrame, rows: int) -> DataFrame:
    """A join side of ``rows`` short rows: broadcast up to ``BROADCAST_ROWS``, left to the planner beyond."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame
