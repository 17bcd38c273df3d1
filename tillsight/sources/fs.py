"""Path checks and clean-up through Hadoop's FileSystem API.

Going through Hadoop's API keeps these operations valid on any store Spark can
write to (local disk, HDFS, object stores), not only the driver's own disk.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

#: Streams pass over files that are this much older than the newest one seen; late files must load too.
ANY_FILE_AGE = "36500d"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_single_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder holding at least one visible data file."""
    return next(data_files(spark, path), None) is not None


def data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """(URI, bytes) of the visible files at or under ``path``; none if nothing is there."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        root = fs.makeQualified(p).toString()
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            name = status.getPath().toString()
            if not any(part.startswith(("_", ".")) for part in name[len(root) :].split("/")):
                yield name, status.getLen()


def visible_children(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The visible files and the visible folders directly under the folder ``path``."""
    fs, p = _fs_and_path(spark, path)
    shown = [s for s in fs.listStatus(p) if not s.getPath().getName().startswith(("_", "."))]
    files, folders = ([s.getPath().toString() for s in shown if s.isFile() is kind] for kind in (True, False))
    return files, folders


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself during this run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
