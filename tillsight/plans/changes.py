"""Carrying later corrections and removals over to an incremental replica.

An incremental sync copies new rows and never looks at old ones again.  A change feed closes that gap: each of its rows
tells how one keyed row looks now, or that it was removed.  ``apply_changes`` finds the days on which the replica holds
changed keys, merges these days with the feed and adds them as one batch that restates them.  Other days are neither read
in full nor written.

The batch also keeps the changes it carried over, under ``changes/batch_id=N``.  They are the memory that makes the order
of delivery irrelevant: a change that is older than the one applied for its key is passed over, in whatever run it comes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans.replication import (
    PendingBatch,
    SyncResult,
    commit_batch,
    logged_batches,
    on_days,
    read_synced,
    synced_mark,
    write_batch,
)
from tillsight.sources.fs import remove_own_output


def changes_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/changes/batch_id={batch_id}"


def latest_changes(changes: DataFrame, key: str, order: str) -> DataFrame:
    """The change with the largest ``order`` of every key.  Each task first reduces its own rows, so busy keys stay cheap."""
    whole = F.struct(*changes.columns)
    return changes.groupBy(key).agg(F.max_by(whole, order).alias("_change")).select("_change.*")


def applied_changes(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All changes that the replica holds, as delivered; None before the first ones."""
    paths = [changes_path(root, table, b.batch_id) for b in logged_batches(spark, root, table) if b.changes]
    return spark.read.parquet(*paths) if paths else None


def _unapplied(latest: DataFrame, applied: DataFrame | None, key: str, order: str) -> DataFrame:
    if applied is None:
        return latest
    done = applied.select(F.col(key).alias("_key"), F.col(order).alias("_order"))
    return latest.join(done, (F.col(key) == F.col("_key")) & (F.col("_order") >= F.col(order)), "left_anti")


def _days(rows: DataFrame, column: str) -> set[_dt.date | None]:
    """The calendar days found in ``column``, None for rows without a time: a list as long as the calendar, not the data."""
    return {row.day for row in rows.select(F.to_date(column).alias("day")).distinct().collect()}


def apply_changes(
    spark: SparkSession,
    changes: DataFrame,
    root: str,
    table: str,
    key: str = "transactionid",
    order: str = "change_id",
    deleted: str = "deleted",
    column: str = "datetime",
) -> SyncResult:
    """Bring the replica up to date from a feed of changes; the result counts the rows written.

    ``changes`` holds the replica's columns, ``order`` (growing in the order of the changes) and ``deleted``.  Per key only
    the change with the largest ``order`` counts.  A removal takes out every row with the key; any other change leaves
    exactly one row, the changed one, where there were none, one or several.  Rows with a NULL key are never touched.

    The same feed again changes nothing and writes nothing, and its parts may come in any order.  A run that stops before
    its log row leaves the replica as it was.
    """
    replica = read_synced(spark, root, table)
    if replica is None:
        raise ValueError(f"{table} has no finished batch to apply changes to")
    columns = [name for name in replica.columns if name != "batch_id"]
    batch_id = logged_batches(spark, root, table)[-1].batch_id + 1

    feed = changes.where(F.col(key).isNotNull()).select(*columns, order, deleted)
    path = changes_path(root, table, batch_id)
    _unapplied(latest_changes(feed, key, order), applied_changes(spark, root, table), key, order).write.mode("overwrite").parquet(path)
    fresh = spark.read.schema(feed.schema).parquet(path)
    count = fresh.count()
    if count == 0:
        remove_own_output(spark, path)
        return SyncResult(None, 0, synced_mark(spark, root, table))

    keyed = replica.where(F.col(key).isNotNull())
    stated = fresh.where(~F.col(deleted)).select(*columns)
    days = _days(keyed.select(key, column).join(fresh.select(key), key, "left_semi"), column) | _days(stated, column)
    touched = on_days(column, days)
    kept = keyed.where(touched).join(fresh.select(key), key, "left_anti").select(*columns)
    unkeyed = replica.where(F.col(key).isNull() & touched).select(*columns)
    merged = kept.unionByName(unkeyed).unionByName(stated)
    written = write_batch(spark, PendingBatch(root, table, column, batch_id, merged, frozenset(days), count))
    commit_batch(spark, written)
    return SyncResult(batch_id, written.rows, synced_mark(spark, root, table))
