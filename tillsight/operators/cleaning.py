"""Turning raw till sales into a clean table, with unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.schemas import TRANSACTION_COLUMNS

LABELS = ("product", "paymentmethod")


def spell_alike(rows: DataFrame, label: str) -> DataFrame:
    """Give values of ``label`` that differ in case or outer spaces only one spelling: the most frequent, then the least.

    The values are counted first, so the table of respellings holds one row per odd spelling and not per row.
    """
    value = F.col(label)
    counted = rows.where(value.isNotNull()).groupBy(value.alias("_odd")).count()
    alike = Window.partitionBy(F.lower(F.trim("_odd"))).orderBy(F.desc("count"), "_odd")
    respelt = counted.withColumn("_usual", F.first("_odd").over(alike)).where("_odd != _usual").select("_odd", "_usual")
    joined = rows.join(respelt, value == F.col("_odd"), "left")
    return joined.withColumn(label, F.coalesce("_usual", label)).drop("_odd", "_usual")


def clean_transactions(tx: DataFrame) -> DataFrame:
    """The distinct sales with labels spelled alike, and ``problem``: why a row cannot be used, or NULL.

    The problems, the first one counting: 'no id'; 'no time'; 'conflict', when another row has the same transactionid,
    whatever is wrong with that one.  Rows without an id are compared with no other row, so they are spread over the tasks.
    """
    rows = tx.select(*TRANSACTION_COLUMNS)
    for label in LABELS:
        rows = spell_alike(rows, label)
    rows = rows.select(*TRANSACTION_COLUMNS).distinct()
    no_id = F.col("transactionid").isNull()
    spread = F.when(no_id, F.xxhash64(*TRANSACTION_COLUMNS))
    same_id = F.count(F.lit(1)).over(Window.partitionBy("transactionid", spread))
    problem = (
        F.when(no_id, "no id").when(F.col("datetime").isNull(), "no time").when(same_id > 1, "conflict")
    )
    return rows.withColumn("problem", problem)


def clean_path(root: str) -> str:
    return f"{root.rstrip('/')}/usable=true"


def quarantine_path(root: str) -> str:
    return f"{root.rstrip('/')}/usable=false"


def write_clean_transactions(tx: DataFrame, root: str) -> None:
    """Write the usable sales to ``clean_path(root)`` and all others to ``quarantine_path(root)``, in one pass.

    Both appear together when the write commits.  An existing ``root`` is left alone and reported.
    """
    sorted_out = clean_transactions(tx).withColumn("usable", F.col("problem").isNull())
    sorted_out.write.partitionBy("usable").parquet(root)


def read_clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Both tables together, told apart by ``problem``."""
    return spark.read.parquet(root).drop("usable")


CLEAN_TRANSACTIONS_SQL = """
WITH products AS (
  SELECT key, arg_min(product, (-n, encode(product)))  AS product
  FROM (SELECT lower(trim(product, ' ')) AS key, product, count(*) AS n FROM sales_transactions
        WHERE product IS NOT NULL GROUP BY ALL) GROUP BY key
), payments AS (
  SELECT key, arg_min(paymentmethod, (-n, encode(paymentmethod))) AS paymentmethod
  FROM (SELECT lower(trim(paymentmethod, ' ')) AS key, paymentmethod, count(*) AS n FROM sales_transactions
        WHERE paymentmethod IS NOT NULL GROUP BY ALL) GROUP BY key
), spelt AS (
  SELECT DISTINCT transactionid, customerid, franchiseid, datetime, p.product, quantity, unitprice, totalprice,
         m.paymentmethod, cardnumber
  FROM sales_transactions t
  LEFT JOIN products p ON lower(trim(t.product, ' ')) = p.key
  LEFT JOIN payments m ON lower(trim(t.paymentmethod, ' ')) = m.key
)
SELECT *, CASE WHEN transactionid IS NULL THEN 'no id' WHEN datetime IS NULL THEN 'no time'
               WHEN count(*) OVER (PARTITION BY transactionid) > 1 THEN 'conflict' END AS problem
FROM spelt
"""
