"""The snapshot store: numbered full copies of the transactions source.

A store is two tables:

- the history (``sales_transactions_raw``): every download is a complete copy of
  the source, stamped with its ``download_id`` and ``downloaded_at``, written
  under its own partition folder ``download_id=N``;
- the log (``download_log``): one row per finished download.

A download is written first and logged last, so the log is the commit record.
Readers resolve download ids from the log and only ever see logged downloads: a
copy written by a run that stopped before its log row stays invisible and is
replaced by the next download that takes its id.  One writer per store is
assumed; concurrent writers need a transactional table format.

A store may begin as two plain files, say an export of an older system.  Nothing can be
added to a file, so later downloads and log rows go to folders beside them, named like
the files with ``.later`` at the end, and readers take both.

Reads of one download filter on ``download_id`` with a literal, so Spark prunes
the scan to that download's partition folder.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.clock import iso_text, ntz_literal
from tillsight.schemas import (
    DOWNLOAD_LOG_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
    TRANSACTION_COLUMNS,
)
from tillsight.sources.fs import has_data_files, is_single_file, path_exists, visible_children


@dataclass(frozen=True)
class SnapshotStore:
    """Locations of a store's history and log tables."""

    history: str
    log: str

    @classmethod
    def at(cls, root: str) -> "SnapshotStore":
        """The store kept under ``root`` with the default table names."""
        root = root.rstrip("/")
        return cls(history=f"{root}/sales_transactions_raw", log=f"{root}/download_log")


# --------------------------------------------------------------------------- store tables


def init_store(spark: SparkSession, store: SnapshotStore) -> None:
    """Create the empty, typed history and log if absent; never touch existing ones."""
    if not path_exists(spark, store.history):
        (
            spark.createDataFrame([], SNAPSHOT_SCHEMA)
            .write.mode("ignore")
            .partitionBy("download_id")
            .parquet(store.history)
        )
    if not path_exists(spark, store.log):
        spark.createDataFrame([], DOWNLOAD_LOG_SCHEMA).write.mode("ignore").parquet(store.log)


def _growing(spark: SparkSession, path: str) -> str:
    """The folder that takes new data of the table at ``path``: ``path`` itself, or one beside it if that is a file."""
    path = path.rstrip("/")
    return f"{path}.later" if is_single_file(spark, path) else path


def _plain_and_partitioned(spark: SparkSession, store: SnapshotStore) -> tuple[list[str], list[str]]:
    """The history's plain files, and its folders of one download each."""
    files, folders = [], []
    for path in dict.fromkeys((store.history, _growing(spark, store.history))):
        if is_single_file(spark, path):
            files.append(path)
        elif has_data_files(spark, path):
            more_files, more_folders = visible_children(spark, path)
            files, folders = files + more_files, folders + more_folders
    return files, folders


def read_history(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """All stored rows, logged or not, with the declared twelve-column schema.

    A history that began as plain files keeps them beside the folders of later downloads.  Spark passes over such
    files when it finds partition folders, so the two are read apart.  A download with a folder of its own has
    replaced any unlogged rows of that id in the plain files.
    """
    files, folders = _plain_and_partitioned(spark, store)
    reader = spark.read.schema(SNAPSHOT_SCHEMA)
    parts = []
    if files:
        replaced = [int(f.rsplit("=", 1)[1]) for f in folders]
        plain = reader.parquet(*files)
        parts.append(plain.where(~F.col("download_id").isin(replaced)) if replaced else plain)
    if folders:
        base = folders[0].rsplit("/", 1)[0]
        parts.append(spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", base).parquet(*folders))
    if not parts:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    parts = [part.select(*SNAPSHOT_COLUMNS) for part in parts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_log(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The download log; empty when the store has none."""
    paths = [p for p in dict.fromkeys((store.log, _growing(spark, store.log))) if has_data_files(spark, p)]
    if not paths:
        return spark.createDataFrame([], DOWNLOAD_LOG_SCHEMA)
    return spark.read.schema(DOWNLOAD_LOG_SCHEMA).parquet(*paths)


def logged_ids(spark: SparkSession, store: SnapshotStore) -> list[int]:
    """Ids of the logged downloads, ascending.  The log holds one small row per download."""
    rows = read_log(spark, store).select("download_id").distinct().collect()
    return sorted(r.download_id for r in rows if r.download_id is not None)


# --------------------------------------------------------------------------- ids


def next_download_id(log: DataFrame) -> DataFrame:
    """One row: the largest logged id plus 1, or 1 for an empty log."""
    return log.agg(
        (F.coalesce(F.max("download_id"), F.lit(0)) + 1).cast("int").alias("next_id")
    )


def latest_download_id(log: DataFrame) -> DataFrame:
    """One row: the largest logged id, NULL when nothing is logged."""
    return log.agg(F.max("download_id").cast("int").alias("download_id"))


def _latest_logged(spark: SparkSession, store: SnapshotStore) -> int | None:
    ids = logged_ids(spark, store)
    return ids[-1] if ids else None


# --------------------------------------------------------------------------- writing


def stamp_snapshot(tx: DataFrame, download_id: int, at: _dt.datetime | str) -> DataFrame:
    """Tag every row with one download id and one zone-less ingest time.

    ``at`` is turned into a literal once, so every row carries the same value
    whatever the session time zone.
    """
    return tx.select(*TRANSACTION_COLUMNS).withColumns(
        {"download_id": F.lit(int(download_id)).cast("int"), "downloaded_at": ntz_literal(at)}
    )


def _now(spark: SparkSession) -> str:
    return iso_text(_dt.datetime.now())


def ingest_snapshot(
    spark: SparkSession,
    source: DataFrame,
    store: SnapshotStore,
    at: _dt.datetime | str | None = None,
) -> int:
    """Take a numbered full copy of ``source`` into the store and log it; returns the id.

    The id is one more than the largest logged id.  The copy overwrites that id's
    partition folder only, which replaces a copy left by a run that never logged
    it, and leaves every other download untouched.  The log row is appended only
    after the copy is complete.  An empty source still gets a logged download.
    """
    init_store(spark, store)
    at_text = iso_text(at) if at is not None else _now(spark)
    download_id = (_latest_logged(spark, store) or 0) + 1
    stamped = stamp_snapshot(source, download_id, at_text).drop("download_id")
    target = f"{_growing(spark, store.history)}/download_id={download_id}"
    stamped.write.mode("overwrite").parquet(target)
    log_row = spark.range(1).select(
        F.lit(download_id).cast("int").alias("download_id"), ntz_literal(at_text).alias("downloaded_at")
    )
    log_row.write.mode("append").parquet(_growing(spark, store.log))
    return download_id


# --------------------------------------------------------------------------- reading


def read_snapshot(spark: SparkSession, store: SnapshotStore, download_id: int | None) -> DataFrame:
    """Every stored row of one logged download; no rows for an unlogged or NULL id."""
    history = read_history(spark, store)
    if download_id is None or int(download_id) not in logged_ids(spark, store):
        return history.where(F.lit(False))
    return history.where(F.col("download_id") == F.lit(int(download_id)))


def read_latest_snapshot(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Every stored row of the newest logged download; no rows with an empty log."""
    return read_snapshot(spark, store, _latest_logged(spark, store))


def load_or_ingest(
    spark: SparkSession,
    source: DataFrame,
    store: SnapshotStore,
    at: _dt.datetime | str | None = None,
) -> DataFrame:
    """The newest logged download; takes one from ``source`` first only if none is logged."""
    init_store(spark, store)
    latest = _latest_logged(spark, store)
    if latest is None:
        latest = ingest_snapshot(spark, source, store, at)
    return read_snapshot(spark, store, latest)


def list_snapshots(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Row count per logged download with stored rows, newest first."""
    ids = logged_ids(spark, store)
    return (
        read_history(spark, store)
        .where(F.col("download_id").isin(ids))
        .groupBy("download_id", "downloaded_at")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("download_id").desc())
    )


def snapshot_labels(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Logged downloads with the dashboard's display label ('yyyyMMdd_HHmmss'), newest first.

    Read from the log alone, so listing the downloads scans no stored rows.
    """
    return (
        read_log(spark, store)
        .select(
            "download_id",
            "downloaded_at",
            F.translate(F.substring(F.col("downloaded_at").cast("string"), 1, 19), " -:", "_").alias("label"),
        )
        .orderBy(F.col("download_id").desc())
    )


def compare_snapshots(
    spark: SparkSession, store: SnapshotStore, first: int = 1, second: int = 2
) -> DataFrame:
    """Row counts of two logged downloads and their difference; no row if either is missing."""
    ids = logged_ids(spark, store)
    wanted = [i for i in (first, second) if i in ids]
    counts = (
        read_history(spark, store)
        .where(F.col("download_id").isin(wanted))
        .groupBy("download_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pivoted = counts.agg(
        F.max(F.when(F.col("download_id") == first, F.col("n"))).alias("first_download"),
        F.max(F.when(F.col("download_id") == second, F.col("n"))).alias("second_download"),
    )
    return pivoted.where(
        F.col("first_download").isNotNull() & F.col("second_download").isNotNull()
    ).select(
        F.lit(int(first)).cast("int").alias("first_id"),
        F.lit(int(second)).cast("int").alias("second_id"),
        "first_download",
        "second_download",
        (F.col("second_download") - F.col("first_download")).alias("diff"),
    )


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements of the read-only jobs over a store registered as the views
# sales_transactions_raw and download_log.

_LOGGED = "download_id IN (SELECT download_id FROM download_log)"
_LATEST = "download_id = (SELECT max(download_id) FROM download_log)"

NEXT_DOWNLOAD_ID_SQL = (
    "SELECT (coalesce(max(download_id), 0) + 1)::INTEGER AS next_id FROM download_log"
)

LATEST_DOWNLOAD_ID_SQL = "SELECT max(download_id)::INTEGER AS download_id FROM download_log"

READ_SNAPSHOT_SQL = f"SELECT * FROM sales_transactions_raw WHERE download_id = 2 AND {_LOGGED}"

READ_LATEST_SNAPSHOT_SQL = f"SELECT * FROM sales_transactions_raw WHERE {_LATEST}"

LIST_SNAPSHOTS_SQL = f"""
SELECT download_id, downloaded_at, count(*)::BIGINT AS transactions
FROM sales_transactions_raw
WHERE {_LOGGED}
GROUP BY download_id, downloaded_at
ORDER BY download_id DESC
"""

COMPARE_SNAPSHOTS_SQL = f"""
WITH c AS (SELECT download_id, count(*) AS n FROM sales_transactions_raw
           WHERE {_LOGGED} GROUP BY download_id)
SELECT 1::INTEGER AS first_id, 2::INTEGER AS second_id,
       a.n::BIGINT AS first_download, b.n::BIGINT AS second_download, (b.n - a.n)::BIGINT AS diff
FROM c a JOIN c b ON a.download_id = 1 AND b.download_id = 2
"""

LATEST_REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, sum(totalprice)::DECIMAL(28,3) AS revenue, count(*)::BIGINT AS transactions
FROM sales_transactions_raw WHERE {_LATEST}
GROUP BY product
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST
"""

LATEST_HOURLY_COUNTS_SQL = f"""
SELECT CAST(extract(hour FROM datetime) AS INTEGER) AS hour, count(*)::BIGINT AS transactions
FROM sales_transactions_raw WHERE {_LATEST}
GROUP BY 1
ORDER BY hour ASC NULLS LAST
"""

STAMP_SNAPSHOT_SQL = """
SELECT *, 7::INTEGER AS download_id, TIMESTAMP '2025-07-01 12:00:00.000001' AS downloaded_at
FROM sales_transactions
"""

SNAPSHOT_LABELS_SQL = """
SELECT download_id, downloaded_at, strftime(downloaded_at, '%Y%m%d_%H%M%S') AS label
FROM download_log
ORDER BY download_id DESC
"""
