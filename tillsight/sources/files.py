"""Files: headered CSV, columnar folders, guarded appends and write manifests.

All reads take declared schemas where values must survive exactly: CSV never
infers types, so card numbers keep their leading zeros, and zone-less times keep
their microseconds.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schemas import same_columns
from tillsight.sources.fs import data_files, has_data_files

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
"""Zone-less times in CSV: always six fraction digits."""

NULL_MARK = "\u0000"
"""Read-side NULL marker.  The parser hands it back for an empty unquoted field, so
NULL stays apart from a quoted empty string, which reads back as ''."""


class SchemaMismatchError(ValueError):
    """Raised when a frame's columns do not match the target it is appended to."""


# --------------------------------------------------------------------------- CSV


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV into folder ``path``.

    NULL is an empty unquoted field, empty text is written as ``""``, leading and
    trailing spaces are kept, times carry six fraction digits and decimals their
    full scale, so a read with the declared schema gives the same values back.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _csv_reader(spark: SparkSession, schema: T.StructType, multi_line: bool):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False
) -> DataFrame:
    """Read headered CSV with a declared schema, matching columns by header name.

    The header gives the column order of the files; the declared types are laid
    over it, every file's header is checked against it, and the result comes back
    in the declared order.  A value that does not parse as its type fails the job
    instead of turning NULL.  ``multi_line`` allows quoted line breaks.
    """
    header = spark.read.option("header", True).option("multiLine", multi_line).csv(path).columns
    declared = {f.name: f for f in schema.fields}
    missing = [name for name in declared if name not in header]
    extra = [name for name in header if name not in declared]
    if missing or extra:
        raise SchemaMismatchError(f"CSV header differs: missing {missing}, unexpected {extra}")
    in_file_order = T.StructType([declared[name] for name in header])
    df = _csv_reader(spark, in_file_order, multi_line).option("enforceSchema", False).csv(path)
    return df.select(*schema.fieldNames())


def read_csv_text(
    spark: SparkSession, path: str, columns: list[str], multi_line: bool = False
) -> DataFrame:
    """Headered CSV read back as text: every column a string, empty unquoted fields NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema, multi_line=multi_line)


# --------------------------------------------------------------------------- columnar folders


def write_files(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` into folder ``path`` in ``overwrite`` or ``append`` mode, columnar format."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    df.write.mode(mode).format(fmt).save(path)


def read_parquet_dir(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file under ``path`` as one table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def create_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` at ``path`` unless something is there already."""
    spark.createDataFrame([], schema).write.mode("ignore").format(fmt).save(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the existing table at ``path``; reject any schema drift.

    The check runs before anything is written, so a rejected frame changes
    nothing.  Spark's job commit publishes the new files only when every task has
    finished, so readers see all of an append or none of it.
    """
    spark = df.sparkSession
    if not has_data_files(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    target = spark.read.format(fmt).load(path).schema
    if not same_columns(df.schema, target):
        raise SchemaMismatchError(
            f"cannot append {df.schema.simpleString()} to {target.simpleString()}"
        )
    df.write.mode("append").format(fmt).save(path)


# --------------------------------------------------------------------------- manifests


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """(file, bytes) of every data file under ``path`` as the folder is now; later writes do not change it.

    Only the file system is asked, no file is read.  Local files are named by their plain path, files on other stores
    by their full URI.
    """
    return spark.createDataFrame(
        [(_shown_name(file), size) for file, size in data_files(spark, path)], "file string, bytes bigint"
    )


def _shown_name(uri: str) -> str:
    return re.sub(r"^file:(//)?(?=/)", "", uri)


def load_manifest(
    spark: SparkSession, path: str, before: DataFrame | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Files under ``path`` that are absent from ``before``, with their rows and bytes; a file without rows has 0.

    ``before`` is a ``file_listing`` taken before the write; without it every file is reported.  Only the new files are
    opened, and for Parquet only their footers, since a count needs no column.
    """
    listing = file_listing(spark, path)
    new = listing if before is None else listing.join(before.select("file"), "file", "left_anti")
    names = [row.file for row in new.collect()]
    if not names:
        return spark.createDataFrame([], "file string, rows bigint, bytes bigint")
    held = (
        spark.read.format(fmt)
        .load(names)
        .groupBy(F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?(?=/)", "").alias("file"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return new.join(held, "file", "left").select("file", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "bytes")
