"""Running sales figures over the transaction feed read as a stream.

The aggregates carry no watermark: a late row still updates its own hour, month
or product however late it arrives, and the state keeps one row per group (hours,
months, products, payment methods: all small domains).  Each micro-batch emits
the complete result, which is written as a new logged version of a result table
(``plans.replication.write_version``); a replayed micro-batch rewrites its own
version, so readers of the latest version never see a partial or doubled count.
State and source offsets live in the checkpoint, so a restart neither loses nor
double counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.clock import hour_of_day, month_label
from tillsight.functions.money import exact_sum, round_money
from tillsight.operators.sales import SKETCH_LG_K, approx_distinct
from tillsight.plans.replication import read_current_version, write_version
from tillsight.schemas import REVENUE, TRANSACTION_SCHEMA
from tillsight.sources.fs import ANY_FILE_AGE


def transaction_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def running_hourly_counts(stream: DataFrame) -> DataFrame:
    """Rows with a non-NULL id per hour of day."""
    return stream.groupBy(hour_of_day("datetime").alias("hour")).agg(
        F.count("transactionid").alias("transactions")
    )


def running_revenue_by_product(stream: DataFrame) -> DataFrame:
    """Exact revenue (0 when none) and non-NULL id count per product."""
    return stream.groupBy("product").agg(
        F.coalesce(exact_sum("totalprice"), F.lit(0).cast(REVENUE)).alias("revenue"),
        F.count("transactionid").alias("transactions"),
    )


def running_monthly_revenue(stream: DataFrame) -> DataFrame:
    """Row count and revenue rounded to cents per 'yyyy-MM' month."""
    return stream.groupBy(month_label("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        round_money(F.sum("totalprice")).alias("revenue"),
    )


def running_payment_counts(stream: DataFrame) -> DataFrame:
    """Row count per payment method."""
    return stream.groupBy("paymentmethod").agg(F.count(F.lit(1)).alias("count"))


def running_live_kpis(stream: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Row count, exact revenue and sketched distinct customers and stores."""
    return stream.agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("totalprice").alias("revenue"),
        approx_distinct("customerid", lg_k).alias("active_customers"),
        approx_distinct("franchiseid", lg_k).alias("active_franchises"),
    )


def publish_complete(
    aggregate: DataFrame,
    result_root: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, publishing each epoch as a version.

    An epoch that is replayed after a failure takes its version again.  The epochs of another checkpoint count anew, but
    their results are newer, so they get versions of their own.  With ``available_now`` the query processes every file
    present and stops.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")  # kept in the checkpoint
        write_version(spark, batch, result_root, table, origin=f"{query_id}/{epoch_id}")

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_published(spark: SparkSession, result_root: str, table: str) -> DataFrame | None:
    """The latest complete result published by ``publish_complete``."""
    return read_current_version(spark, result_root, table)
