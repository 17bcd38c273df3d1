"""Old landing files, changed source columns, and time text in other forms."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tillsight.functions.clock import parse_text_datetimes
from tillsight.plans.replication import incremental_sync, read_synced
from tillsight.plans.snapshots import SnapshotStore, snapshot_labels
from tillsight.schemas import TRANSACTION_SCHEMA
from tillsight.streaming.landing import load_new_files, read_loaded
from tillsight.streaming.running import transaction_stream


def _age(folder, days, known=()):
    for name in os.listdir(folder):
        if name not in known:
            os.utime(os.path.join(folder, name), (time.time() - days * 86400,) * 2)


def test_a_file_much_older_than_the_newest_one_loads_once(spark, work):
    landing, target = f"{work}/landing", f"{work}/target"
    schema = spark.range(1).schema
    spark.range(10).coalesce(1).write.parquet(landing)
    load_new_files(spark, landing, target, f"{work}/checkpoint", schema)
    known = os.listdir(landing)
    spark.range(10, 17).coalesce(1).write.mode("append").parquet(landing)
    _age(landing, 30, known)
    for _ in range(2):
        load_new_files(spark, landing, target, f"{work}/checkpoint", schema)
        assert read_loaded(spark, target, schema).count() == 17


def test_the_transaction_stream_reads_old_files(spark, work, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/sales_transactions.parquet").limit(5).coalesce(1)
    landing, known = f"{work}/landing", []

    def run():
        stream = transaction_stream(spark, landing).writeStream.format("parquet")
        stream.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start(f"{work}/out").awaitTermination()
        return spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{work}/out").count()

    rows.write.parquet(landing)
    known = os.listdir(landing)
    assert run() == 5
    rows.write.mode("append").parquet(landing)
    _age(landing, 30, known)
    assert run() == 10


def test_changed_columns_are_rejected_before_a_batch_is_written(spark, work):
    rows = spark.sql("select 1 as quantity, timestamp_ntz'2024-01-01 10:00:00' as datetime")
    incremental_sync(spark, rows, work, "sales")
    later = rows.withColumn("datetime", F.expr("timestamp_ntz'2024-01-02 10:00:00'"))
    for changed in (later.withColumn("extra", F.lit(1)), later.withColumn("quantity", F.lit("1"))):
        with pytest.raises(ValueError, match="columns of sales differ"):
            incremental_sync(spark, changed, work, "sales")
    assert read_synced(spark, work, "sales").agg(F.sum("quantity")).first()[0] == 1
    incremental_sync(spark, later, work, "sales")
    assert read_synced(spark, work, "sales").count() == 2


@pytest.mark.parametrize("text", ["2024", "2024-01-01", "2024-01-01 00:00:00+05:00"])
def test_other_forms_of_time_text_fail(spark, text):
    with pytest.raises(Exception, match="not a timestamp"):
        parse_text_datetimes(spark.createDataFrame([(text,)], "datetime string")).collect()


def test_labels_do_not_depend_on_the_session_zone(spark, work):
    store = SnapshotStore.at(work)
    log = spark.sql("select 1 as download_id, timestamp_ntz'2024-03-10 02:30:00' as downloaded_at")
    log.write.parquet(store.log)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert snapshot_labels(spark, store).first().label == "20240310_023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
