"""Replication of source tables into a target root, by full refresh or incremental load.

Two table layouts live under ``root/<table>/``:

- **Fully refreshed tables** are written to a new folder ``version=N`` on every
  refresh, N being the last logged version plus 1, then logged in ``_versions``.
  Readers (and the optional catalog table) use the latest logged version only,
  so files of earlier refreshes are never read; old versions are kept.
- **Incremental tables** append batches under ``data/batch_id=N`` and log each one
  in ``_batches`` after its data is complete.  The high-water mark is the largest
  time in the logged batches, kept in the log itself, so finding it reads no
  data.  A batch written by a run that stopped before logging it is invisible and
  is overwritten by the retry, which takes the same batch id; a target without
  logged batches counts as absent and gets a full first load.

Row counts come from ``DataFrame.observe`` on the write itself, so a source is
read once per run.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.clock import iso_text, ntz_literal
from tillsight.schemas import BATCH_LOG_SCHEMA, VERSION_LOG_SCHEMA, same_columns
from tillsight.sources.fs import has_data_files, remove_own_output

REPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("watermark", T.TimestampNTZType()),
    ]
)
"""One row per replicated table: how it was loaded, rows written and the mark after the run."""


def _table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _logged_at(spark: SparkSession) -> str:
    return iso_text(_dt.datetime.now())


# --------------------------------------------------------------------------- marks


def high_watermark(target: DataFrame, column: str = "datetime") -> DataFrame:
    """One row: the largest non-NULL ``column`` of the rows already copied; NULL if none."""
    return target.agg(F.max(column).alias("watermark"))


def incremental_extract(
    source: DataFrame, column: str, mark: _dt.datetime | str | None
) -> DataFrame:
    """Source rows strictly newer than ``mark``; every row when there is no mark.

    The mark is a zone-less literal, so the filter reaches the Parquet scan (or the
    database query) and does not depend on the session time zone.
    """
    if mark is None:
        return source
    return source.where(F.col(column) > ntz_literal(mark))


# --------------------------------------------------------------------------- full refresh


def _version_log_path(root: str, table: str) -> str:
    return f"{_table_root(root, table)}/_versions"


def logged_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    path = _version_log_path(root, table)
    if not has_data_files(spark, path):
        return []
    rows = spark.read.schema(VERSION_LOG_SCHEMA).parquet(path).select("version").distinct().collect()
    return sorted(r.version for r in rows)


def version_path(root: str, table: str, version: int) -> str:
    return f"{_table_root(root, table)}/version={version}"


def _version_of(spark: SparkSession, root: str, table: str, origin: str) -> int | None:
    """The version that was logged for ``origin``, if any."""
    path = _version_log_path(root, table)
    if not has_data_files(spark, path):
        return None
    return spark.read.schema(VERSION_LOG_SCHEMA).parquet(path).where(F.col("origin") == origin).agg(F.max("version")).first()[0]


def write_version(
    spark: SparkSession, df: DataFrame, root: str, table: str, origin: str | None = None
) -> tuple[int, int]:
    """Write ``df`` as a new logged version of ``table``; returns (version, rows).

    The version is the last logged one plus 1.  Work that may be replayed names its ``origin``: if that
    has a version already, its folder is overwritten and no later version is hidden.
    """
    version = _version_of(spark, root, table, origin) if origin is not None else None
    if version is None:
        known = logged_versions(spark, root, table)
        version = (known[-1] if known else 0) + 1
    observation = Observation(f"refresh_{table}_{version}")
    (
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .parquet(version_path(root, table, version))
    )
    rows = int(observation.get["rows"])
    log_row = spark.range(1).select(
        F.lit(version).cast("long").alias("version"),
        F.lit(rows).cast("long").alias("rows"),
        ntz_literal(_logged_at(spark)).alias("logged_at"),
        F.lit(origin).cast("string").alias("origin"),
    )
    log_row.write.mode("append").parquet(_version_log_path(root, table))
    return version, rows


def read_current_version(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of the latest logged version, or None when the table has never been refreshed."""
    known = logged_versions(spark, root, table)
    if not known:
        return None
    return spark.read.parquet(version_path(root, table, known[-1]))


def point_catalog_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` read the Parquet folder ``path``.

    An existing external table with the same columns is re-pointed in place; one
    with other columns is dropped and created again (dropping an external table
    deletes no files).  A managed table of that name is left alone and reported,
    since replacing it would delete data this job does not own.
    """
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace its data")
        new_schema = spark.read.parquet(path).schema
        if same_columns(spark.table(name).schema, new_schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def full_refresh(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: str,
    catalog_table: str | None = None,
) -> tuple[int, int]:
    """Replace ``table`` wholesale from ``df``: new version folder, log row, then the switch.

    Returns (version, rows written).  With ``catalog_table`` the named table is
    pointed at the new version, so it never reads files of an earlier refresh.
    """
    version, rows = write_version(spark, df, root, table)
    if catalog_table is not None:
        point_catalog_table(spark, catalog_table, version_path(root, table, version))
    return version, rows


# --------------------------------------------------------------------------- incremental


def _batch_log_path(root: str, table: str) -> str:
    return f"{_table_root(root, table)}/_batches"


def _data_root(root: str, table: str) -> str:
    return f"{_table_root(root, table)}/data"


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{_data_root(root, table)}/batch_id={batch_id}"


def logged_batches(spark: SparkSession, root: str, table: str) -> list[T.Row]:
    """Committed batches of an incremental target (one small log row each), by id."""
    path = _batch_log_path(root, table)
    if not has_data_files(spark, path):
        return []
    rows = spark.read.schema(BATCH_LOG_SCHEMA).parquet(path).collect()
    latest: dict[int, T.Row] = {}
    for row in rows:
        latest[row.batch_id] = row
    return [latest[k] for k in sorted(latest)]


def synced_mark(spark: SparkSession, root: str, table: str) -> _dt.datetime | None:
    """The largest non-NULL mark over the logged batches; None means no mark."""
    marks = [b.max_mark for b in logged_batches(spark, root, table) if b.max_mark is not None]
    return max(marks) if marks else None


def read_synced(
    spark: SparkSession, root: str, table: str, batch_ids: list[int] | None = None
) -> DataFrame | None:
    """The incremental target as readers see it: logged batches only, with ``batch_id``.

    Only the logged batch folders are listed, so stray files of a run that never
    committed are not read at all.  Days that a later batch restates are taken from
    that batch alone.  ``batch_ids`` narrows the read to some logged batches.  None
    when no batch is logged.
    """
    batches = logged_batches(spark, root, table)
    if not batches:
        return None
    logged = [b.batch_id for b in batches]
    ids = logged if batch_ids is None else [i for i in logged if i in set(batch_ids)]
    data_root = _data_root(root, table)
    paths = [batch_path(root, table, i) for i in ids or logged[:1]]
    rows = spark.read.option("basePath", data_root).parquet(*paths)
    return rows.where(_still_current(batches)) if ids else rows.where(F.lit(False))


def on_days(column: str, days: set[_dt.date | None]) -> Column:
    """True for rows whose ``column`` falls on one of ``days``; None stands for rows without a time."""
    day = F.to_date(column)
    return F.when(day.isNull(), F.lit(None in days)).otherwise(day.isin([d for d in days if d is not None]))


def _still_current(batches: list[T.Row]) -> Column:
    """True for rows that no later batch restates.  Each day is named once, with the last batch that restates it."""
    last = {(b.day_column, day): b.batch_id for b in batches for day in b.restated_days or ()}
    current = F.lit(True)
    for column, batch_id in sorted({(column, batch_id) for (column, _), batch_id in last.items()}):
        days = {day for (c, day), b in last.items() if (c, b) == (column, batch_id)}
        current &= (F.col("batch_id") >= batch_id) | ~on_days(column, days)
    return current


def recover_target(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The incremental target as it can be trusted after a crash, or None if absent.

    Only logged batches count: a folder holding files but no logged batch is
    treated as absent, so the next sync does a full first load.  Nothing is
    deleted; stray files are simply never read, and a retry overwrites a stray
    batch that reuses its id.
    """
    return read_synced(spark, root, table)


@dataclass(frozen=True)
class PendingBatch:
    """A batch chosen for the next incremental run, not yet written."""

    root: str
    table: str
    column: str
    batch_id: int
    rows: DataFrame
    restated_days: frozenset[_dt.date | None] | None = None
    changes: int | None = None


@dataclass(frozen=True)
class WrittenBatch:
    pending: PendingBatch
    rows: int
    min_mark: _dt.datetime | None
    max_mark: _dt.datetime | None


@dataclass(frozen=True)
class SyncResult:
    batch_id: int | None
    rows: int
    watermark: _dt.datetime | None


def prepare_batch(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    table: str,
    column: str = "datetime",
    key: str | None = None,
    lookback: _dt.timedelta | None = None,
    prune_batches: bool = False,
    freeze: bool = False,
) -> PendingBatch:
    """Choose the rows of the next batch.

    Without a mark (no logged batch, or only NULL times) every source row is taken.
    Otherwise the strict rule takes rows with ``column`` after the mark; rows at or
    before it, and NULL times, are left behind.  With ``key`` and ``lookback`` the
    rows from ``mark - lookback`` on are re-read and those whose key is already in
    the target (NULL matching NULL) are skipped, which catches late rows inside the
    window.  Only the target keys that occur in the window are brought to the
    anti-join; the target is scanned for its key column alone, and when the
    window's keys are few (the usual case) AQE broadcasts them, so the target is
    not shuffled.

    ``freeze`` fixes an upper bound first: the source's current largest time, one
    scalar query.  Rows after it wait for the next run.  This matters for a live
    database read in parallel ranges, which are separate queries: a row inserted
    between them could otherwise carry a time below the batch's mark and be
    skipped for good.

    ``prune_batches`` restricts that key check to the logged batches whose latest
    time reaches the window.  It is exact when a transaction's time never changes
    (a key in the window then sits in such a batch), and it keeps each run's reads
    proportional to the recent batches instead of the whole target.
    """
    batches = logged_batches(spark, root, table)
    batch_id = (batches[-1].batch_id if batches else 0) + 1
    marks = [b.max_mark for b in batches if b.max_mark is not None]
    mark = max(marks) if marks else None
    if freeze:
        upper = source.agg(F.max(column).alias("upper")).first().upper
        if upper is not None:
            bounded = F.col(column) <= ntz_literal(upper)
            keep_nulls = mark is None
            source = source.where((bounded | F.col(column).isNull()) if keep_nulls else bounded)
    if mark is None:
        rows = source
    elif key is None or lookback is None:
        rows = incremental_extract(source, column, mark)
    else:
        start = mark - lookback
        window = source.where(F.col(column) >= ntz_literal(start))
        ids = None
        if prune_batches:
            ids = [b.batch_id for b in batches if b.max_mark is not None and b.max_mark >= start]
        whole = read_synced(spark, root, table)
        checked = whole if ids is None else read_synced(spark, root, table, ids)
        rows = _skip_loaded_keys(window, checked, whole, key)
    return PendingBatch(root, table, column, batch_id, rows)


def _skip_loaded_keys(
    window: DataFrame, target: DataFrame, whole_target: DataFrame, key: str
) -> DataFrame:
    """Rows of ``window`` whose key is not in the target, NULL matching NULL.

    Non-NULL keys go through an anti-join against only those keys of ``target``
    (the batches worth checking) that occur in the window: a semi-join first, so
    the target is scanned for one column and only its matching keys travel on.
    NULL keys,
    which would all meet in one task, are settled by a single probe of the whole
    target instead: they stay only if it holds no NULL key.  The probe filters on
    ``IS NULL``, which Parquet answers from row-group statistics.
    """
    k = F.col(key)
    window_keys = window.where(k.isNotNull()).select(k.alias("_window_key")).distinct()
    seen = (
        target.where(k.isNotNull())
        .select(k.alias("_target_key"))
        .join(window_keys, F.col("_target_key") == F.col("_window_key"), "left_semi")
        .distinct()
    )
    keyed = window.where(k.isNotNull()).join(seen, k == F.col("_target_key"), "left_anti")
    target_has_null = whole_target.where(k.isNull()).select(F.lit(1)).limit(1).count() > 0
    unkeyed = window.where(k.isNull() & F.lit(not target_has_null))
    return keyed.unionByName(unkeyed)


def write_batch(spark: SparkSession, pending: PendingBatch) -> WrittenBatch:
    """Write a pending batch to its folder, counting rows and marks on the way.

    An empty batch leaves nothing behind, unless it restates days: the folder this call wrote is removed.  Rows whose
    columns differ from those of earlier batches are rejected before anything is written.
    """
    earlier = read_synced(spark, pending.root, pending.table)
    if earlier is not None and not same_columns(earlier.drop("batch_id").schema, pending.rows.schema):
        raise ValueError(f"the columns of {pending.table} differ from those synced before")
    observation = Observation(f"sync_{pending.table}_{pending.batch_id}")
    path = batch_path(pending.root, pending.table, pending.batch_id)
    (
        pending.rows.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.min(pending.column).alias("min_mark"),
            F.max(pending.column).alias("max_mark"),
        )
        .write.mode("overwrite")
        .parquet(path)
    )
    stats = observation.get
    rows = int(stats["rows"])
    if rows == 0 and pending.restated_days is None:
        remove_own_output(spark, path)
    return WrittenBatch(pending, rows, stats.get("min_mark"), stats.get("max_mark"))


def commit_batch(spark: SparkSession, written: WrittenBatch) -> None:
    """Log a written batch, which makes it visible; an empty batch is not logged unless it restates days."""
    pending = written.pending
    if written.rows == 0 and pending.restated_days is None:
        return
    logged_at = _dt.datetime.fromisoformat(_logged_at(spark))
    days = pending.restated_days
    log_row = (
        pending.batch_id,
        written.rows,
        written.min_mark,
        written.max_mark,
        logged_at,
        pending.column if days is not None else None,
        sorted(days, key=lambda day: day or _dt.date.min) if days is not None else None,
        pending.changes,
    )
    log = spark.createDataFrame([log_row], BATCH_LOG_SCHEMA).coalesce(1)
    log.write.mode("append").parquet(_batch_log_path(pending.root, pending.table))


def incremental_sync(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    table: str,
    column: str = "datetime",
    key: str | None = None,
    lookback: _dt.timedelta | None = None,
    prune_batches: bool = False,
    freeze: bool = False,
    catalog_table: str | None = None,
) -> SyncResult:
    """One incremental run: choose, write, then log the batch.  See ``prepare_batch``.

    With ``catalog_table`` the finished batches are also readable under that name (``publish_batches``).
    """
    pending = prepare_batch(spark, source, root, table, column, key, lookback, prune_batches, freeze)
    written = write_batch(spark, pending)
    commit_batch(spark, written)
    if catalog_table is not None:
        publish_batches(spark, root, table, catalog_table)
    return SyncResult(
        written.pending.batch_id if written.rows else None,
        written.rows,
        synced_mark(spark, root, table),
    )


def publish_batches(spark: SparkSession, root: str, table: str, name: str) -> None:
    """Make the logged batches of an incremental target readable as catalog table ``name``.

    The named table is external and partitioned by ``batch_id``; a batch becomes readable when its partition is added,
    which happens here, after its log row.  A batch that was written but never logged has no partition, whatever lies in
    its folder.  Batches that an earlier, stopped run logged but did not publish are added too.  Nothing is copied.

    A partition cannot hide single days of an earlier one, so targets with restated days are refused; read those with
    ``read_synced``.  So is a name that belongs to another table.
    """
    batches = logged_batches(spark, root, table)
    if any(b.restated_days for b in batches):
        raise ValueError(f"{table} has restated days, which a table of batches cannot show")
    if not batches:
        return
    data_root = _data_root(root, table)
    if not spark.catalog.tableExists(name):
        schema = read_synced(spark, root, table).schema
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (batch_id) LOCATION {_text(data_root)}")
    elif not _lies_at(spark, name, data_root):
        raise ValueError(f"{name} is another table; refusing to add batches of {table} to it")
    shown = {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    new = [b.batch_id for b in batches if f"batch_id={b.batch_id}" not in shown]
    if new:
        partitions = " ".join(
            f"PARTITION (batch_id={i}) LOCATION {_text(batch_path(root, table, i))}" for i in new
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
    spark.catalog.refreshTable(name)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lies_at(spark: SparkSession, name: str, path: str) -> bool:
    """True when catalog table ``name`` is kept in folder ``path``."""
    facts = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return facts.get("Location", "").removeprefix("file:").rstrip("/") == path.removeprefix("file:").rstrip("/")


# --------------------------------------------------------------------------- all tables


def replicate(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    full: tuple[str, ...] | list[str],
    incremental: dict[str, str],
    database: str | None = None,
    freeze: bool = False,
    parallel: int = 1,
) -> DataFrame:
    """Replicate every table under its policy; one (table, mode, rows, watermark) row each.

    ``full`` names the tables replaced wholesale, ``incremental`` maps tables loaded
    incrementally to their time column.  With ``database`` each fully refreshed
    table is also published as ``database.table`` in the catalog.  ``freeze`` bounds
    each incremental extract by the source's largest time taken first (see
    ``prepare_batch``), for live database sources.  ``parallel`` above 1 submits up to
    that many full refreshes at once as concurrent Spark jobs, so small tables do
    not leave a large cluster idle one after another; each table still has a
    single writer.
    """

    def refresh(table: str) -> tuple:
        name = f"{database}.{table}" if database else None
        _, rows = full_refresh(spark, sources[table], root, table, name)
        return (table, "full", rows, None)

    if parallel > 1:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            report = list(pool.map(refresh, full))
    else:
        report = [refresh(table) for table in full]
    for table, column in incremental.items():
        name = f"{database}.{table}" if database else None
        result = incremental_sync(spark, sources[table], root, table, column, freeze=freeze, catalog_table=name)
        report.append((table, "incremental", result.rows, result.watermark))
    return spark.createDataFrame(report, REPLICATION_SCHEMA)


# --------------------------------------------------------------------------- DuckDB statements

HIGH_WATERMARK_SQL = "SELECT max(datetime) AS watermark FROM sales_transactions"

INCREMENTAL_EXTRACT_SQL = (
    "SELECT * FROM sales_transactions WHERE datetime > TIMESTAMP '2025-03-01 00:00:00'"
)
