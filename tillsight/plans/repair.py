"""Comparing an incremental replica with its source, day by day, and bringing it level.

Both sides are reduced to one line per day: the number of rows and two sums of row hashes.  Equal lines mean equal days
(up to a chance of about 1 in 10**38), however the rows are ordered or repeated.  Only days that differ are compared row by
row, and only they are written again, as one batch that restates them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.plans.replication import PendingBatch, commit_batch, logged_batches, on_days, read_synced, write_batch
from tillsight.schemas import same_columns

REPAIR_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("replica_rows", T.LongType()),
        T.StructField("missing", T.LongType()),
        T.StructField("surplus", T.LongType()),
    ]
)


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash of all values.  Hashing passes over NULLs, so which values are NULL is hashed as well."""
    missing = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.xxhash64(F.lit(seed), missing, *columns).cast("decimal(20,0)")


def daily_fingerprints(rows: DataFrame, column: str) -> DataFrame:
    """One line per day: rows and two sums of their hashes.  A day's rows are summed in every task before they meet."""
    columns = sorted(c for c in rows.columns)
    return rows.groupBy(F.to_date(column).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash(columns, 1)).alias("first_sum"),
        F.sum(_row_hash(columns, 2)).alias("second_sum"),
    )


def count_differences(source: DataFrame, replica: DataFrame, column: str) -> DataFrame:
    """Per day, the copies that ``replica`` lacks and those it has too many of; NULL equals NULL and repeats count."""
    columns = source.columns
    sides = source.select(*columns, F.lit(1).alias("_side")).unionByName(replica.select(*columns, F.lit(-1).alias("_side")))
    lacking = sides.groupBy(*columns).agg(F.sum("_side").alias("lacking"))
    return lacking.groupBy(F.to_date(column).alias("day")).agg(
        F.sum(F.greatest("lacking", F.lit(0))).alias("missing"),
        F.sum(F.greatest(-F.col("lacking"), F.lit(0))).alias("surplus"),
    )


def repair_replica(spark: SparkSession, source: DataFrame, root: str, table: str, column: str = "datetime") -> DataFrame:
    """Bring the replica level with ``source``; returns the differences found, one row per day of either.

    The columns are day (NULL for rows without a time), source_rows, replica_rows before the repair, missing and surplus.
    A day can have both.  Where nothing differs nothing is written, so a second run reports zeros and changes nothing.
    The report is as long as the calendar, so it is gathered before the repair takes effect.

    ``source`` is read more than once: give it a snapshot rather than a table that changes meanwhile.
    """
    replica = read_synced(spark, root, table)
    if replica is None:
        raise ValueError(f"{table} has no finished batch to repair")
    replica = replica.drop("batch_id")
    if not same_columns(source.schema, replica.schema):
        raise ValueError(f"the columns of {table} differ from those of its source")

    lines = {
        side: {row.day: (row.rows, row.first_sum, row.second_sum) for row in daily_fingerprints(rows, column).collect()}
        for side, rows in (("source", source), ("replica", replica))
    }
    days: set[_dt.date | None] = {*lines["source"], *lines["replica"]}
    differing = {day for day in days if lines["source"].get(day) != lines["replica"].get(day)}
    counted = {}
    if differing:
        touched = on_days(column, differing)
        counted = {row.day: row for row in count_differences(source.where(touched), replica.where(touched), column).collect()}
        batch_id = logged_batches(spark, root, table)[-1].batch_id + 1
        level = PendingBatch(root, table, column, batch_id, source.where(touched), frozenset(differing))
        commit_batch(spark, write_batch(spark, level))

    def line(day: _dt.date | None) -> tuple:
        rows = (lines[side].get(day, (0,))[0] for side in ("source", "replica"))
        return (day, *rows, counted[day].missing if day in counted else 0, counted[day].surplus if day in counted else 0)

    return spark.createDataFrame([line(day) for day in sorted(days, key=lambda day: (day is None, day))], REPAIR_SCHEMA)
