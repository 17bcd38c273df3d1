"""The snapshot store's full copies as one history table, in which an unchanged sale takes one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.plans.snapshots import SnapshotStore, logged_ids, read_history
from tillsight.schemas import TRANSACTION_COLUMNS


def sale_history(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The ten columns of each distinct sale, how many ``copies`` of it the downloads held, and from which to which.

    There is a row per longest run of logged downloads in direct succession that hold a sale equally often.  Stored
    copies that were never logged are ignored; a logged download without rows ends all runs.

    Repeated rows are counted before anything else, so a sale has at most one row per download from then on.
    """
    ids = logged_ids(spark, store)
    stored = read_history(spark, store).where(F.col("download_id").isin(ids))
    held = stored.groupBy(*TRANSACTION_COLUMNS, "download_id").agg(F.count("*").alias("copies"))
    # Within a run, the place in the log and the place among the sale's own downloads grow alike.
    place = F.array_position(F.array(*map(F.lit, ids)).cast("array<int>"), F.col("download_id"))
    own = F.row_number().over(Window.partitionBy(*TRANSACTION_COLUMNS, "copies").orderBy("download_id"))
    runs = held.withColumn("run", place - own).groupBy(*TRANSACTION_COLUMNS, "copies", "run")
    return runs.agg(F.min("download_id").alias("first_download"), F.max("download_id").alias("last_download")).drop("run")


def write_sale_history(spark: SparkSession, store: SnapshotStore, path: str) -> None:
    """Write the history table to ``path``, which must be free; the store is only read."""
    sale_history(spark, store).write.parquet(path)


def download_from_history(history: DataFrame, download_id: int) -> DataFrame:
    """The rows of one logged download, rebuilt from the history table."""
    then = history.where((F.col("first_download") <= download_id) & (F.col("last_download") >= download_id))
    each = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return then.select(*TRANSACTION_COLUMNS, each.alias("copy")).drop("copy")


SALE_HISTORY_SQL = """
WITH log AS (SELECT download_id, row_number() OVER (ORDER BY download_id) AS place FROM (SELECT DISTINCT download_id FROM download_log)),
     held AS (SELECT r.* EXCLUDE (downloaded_at), place, count(*) AS copies
              FROM sales_transactions_raw r JOIN log USING (download_id) GROUP BY ALL),
     runs AS (SELECT *, place - row_number() OVER (
                PARTITION BY transactionid, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice,
                             paymentmethod, cardnumber, copies ORDER BY place) AS run FROM held)
SELECT transactionid, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice, paymentmethod, cardnumber,
       copies, min(download_id) AS first_download, max(download_id) AS last_download
FROM runs
GROUP BY transactionid, customerid, franchiseid, datetime, product, quantity, unitprice, totalprice, paymentmethod, cardnumber,
         copies, run
"""
