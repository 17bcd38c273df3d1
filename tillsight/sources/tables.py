"""Reading the sales tables from a folder that holds one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillsight.schemas import CHANGE_SCHEMA, DOWNLOAD_LOG_SCHEMA, SNAPSHOT_SCHEMA, TRANSACTION_SCHEMA

DECLARED = {
    "sales_transactions": TRANSACTION_SCHEMA,
    "sales_transactions_changes": CHANGE_SCHEMA,
    "sales_transactions_raw": SNAPSHOT_SCHEMA,
    "download_log": DOWNLOAD_LOG_SCHEMA,
}
"""Tables read with a declared schema; the others carry the schema of their files."""


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    suffix: str = ".parquet",
) -> DataFrame:
    """Lazy scan of table ``name`` in ``folder``; filters and projections reach the files."""
    schema = schema or DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(folder, name, suffix))
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Transactions at ``path`` with the declared ten-column schema."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path).select(*TRANSACTION_SCHEMA.fieldNames())
