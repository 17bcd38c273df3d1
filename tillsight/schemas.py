"""Declared schemas of the sales tables and the types of computed money columns.

No table declares a key or NOT NULL, so every field is nullable.  Timestamps are
zone-less (``timestamp_ntz``) throughout, so results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 3)
"""Unit and total prices as stored by the tills."""

REVENUE = T.DecimalType(28, 3)
"""Exact sum of prices: Spark widens a decimal(18,3) sum by ten digits."""

MONEY = T.DecimalType(28, 2)
"""Rounded money results (two decimals, half away from zero)."""

PERCENT = T.DecimalType(5, 2)
"""Percentages with two decimals."""

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transactionid", T.StringType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("franchiseid", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unitprice", PRICE),
        T.StructField("totalprice", PRICE),
        T.StructField("paymentmethod", T.StringType()),
        T.StructField("cardnumber", T.StringType()),
    ]
)
"""One row per till sale."""

TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()

SNAPSHOT_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("download_id", T.IntegerType()),
        T.StructField("downloaded_at", T.TimestampNTZType()),
    ]
)
"""A stored download: the transaction columns plus the download's id and time."""

SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.fieldNames()

DOWNLOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("download_id", T.IntegerType()),
        T.StructField("downloaded_at", T.TimestampNTZType()),
    ]
)
"""One row per finished download; a download is visible only once logged."""

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("deleted", T.BooleanType()),
        *TRANSACTION_SCHEMA.fields,
    ]
)
"""The feed of changes made to sales after they were recorded: how the sale looks now, or that it was removed."""

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("min_mark", T.TimestampNTZType()),
        T.StructField("max_mark", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("day_column", T.StringType()),
        T.StructField("restated_days", T.ArrayType(T.DateType())),
        T.StructField("changes", T.LongType()),
    ]
)
"""One row per committed incremental batch of a replication target.

A batch may restate whole days (of ``day_column``, NULL for rows without a time): it holds all rows of these days, and
those of earlier batches no longer count.  ``changes`` counts the changed keys that the batch carried over.
"""

VERSION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("origin", T.StringType()),
    ]
)
"""One row per committed version of a fully refreshed table.

``origin`` names the piece of work a version comes from, where that can be repeated: a replay takes its version again.
"""

STACKED_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
"""Report tables stacked into one frame of (section, key, metric, value)."""


def same_columns(left: T.StructType, right: T.StructType) -> bool:
    """True when both schemas have the same column names and types, in order.

    Nullability is ignored: Parquet files and computed frames disagree on it
    without any change in the values.
    """
    if len(left.fields) != len(right.fields):
        return False
    return all(
        a.name == b.name and _strip_nullability(a.dataType) == _strip_nullability(b.dataType)
        for a, b in zip(left.fields, right.fields)
    )


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True
        )
    return dtype
