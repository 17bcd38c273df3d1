"""One read of a live table that feeds both the snapshot store and the incremental replica."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.replication import SyncResult, incremental_sync
from tillsight.plans.snapshots import SnapshotStore, ingest_snapshot, read_snapshot
from tillsight.schemas import TRANSACTION_COLUMNS


@dataclass(frozen=True)
class Captured:
    download_id: int
    synced: SyncResult


def capture_table(
    spark: SparkSession,
    source: DataFrame,
    store: SnapshotStore,
    root: str,
    table: str,
    column: str = "datetime",
    at: _dt.datetime | str | None = None,
    catalog_table: str | None = None,
) -> Captured:
    """Take a numbered snapshot of ``source``, then sync the replica from that snapshot.

    The source, typically ``jdbc.read_database_table``, is read once.  Sales entered while the job runs are in both
    targets or in neither, and the replica's mark never passes a row that the snapshot lacks.  Both targets log their part
    after its data; if the run stops between the two, the next one takes a new snapshot and the replica catches up.
    """
    download_id = ingest_snapshot(spark, source, store, at)
    stored = read_snapshot(spark, store, download_id).select(*TRANSACTION_COLUMNS)
    return Captured(download_id, incremental_sync(spark, stored, root, table, column, catalog_table=catalog_table))
