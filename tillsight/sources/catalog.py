"""Named tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schemas import same_columns
from tillsight.sources.files import SchemaMismatchError


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace table ``name`` from ``df``, taking ``df``'s schema; returns the table."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def create_table_if_absent(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` from ``df`` only if the name is free; returns the table."""
    df.write.mode("ignore").saveAsTable(name)
    return df.sparkSession.table(name)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of one database (``table_name``); temporary views are not listed."""
    return (
        spark.sql(f"SHOW TABLES IN {database}")
        .where(~F.col("isTemporary"))
        .select(F.col("tableName").alias("table_name"))
    )


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet data at ``path`` as external table ``name`` (no data is copied)."""
    spark.catalog.createTable(name, path=path, source="parquet")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to the existing table ``name``; reject a frame whose columns differ.

    Columns are matched by name and type before anything is written, so a drifted
    frame leaves the table unchanged.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        raise ValueError(f"no table named {name}")
    target = spark.table(name).schema
    if not same_columns(df.schema, target):
        raise SchemaMismatchError(f"cannot append {df.schema.simpleString()} to {target.simpleString()}")
    df.write.insertInto(name)
