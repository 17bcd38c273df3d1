"""The snapshot store: numbering, commit by log row, unlogged copies, pruning."""

from __future__ import annotations

import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillsight.plans import snapshots as snap
from tillsight.plans import folder_jobs, replication, reports
from tillsight.plans.capture import capture_table
from tillsight.schemas import DOWNLOAD_LOG_SCHEMA, TRANSACTION_COLUMNS


def _ids(df):
    return sorted(r.transactionid or "" for r in df.collect())


def test_init_store_is_idempotent(spark, work):
    store = snap.SnapshotStore.at(work)
    snap.init_store(spark, store)
    snap.init_store(spark, store)
    assert snap.read_history(spark, store).count() == 0
    assert snap.read_log(spark, store).count() == 0
    assert snap.next_download_id(snap.read_log(spark, store)).first().next_id == 1
    assert snap.latest_download_id(snap.read_log(spark, store)).first().download_id is None


def test_three_downloads_read_back_and_compare(spark, work):
    store = snap.SnapshotStore.at(work)
    tx = fx.transactions(spark)
    first = snap.ingest_snapshot(spark, tx.limit(4), store, at="2024-06-01 00:00:00.000001")
    second = snap.ingest_snapshot(spark, tx, store, at="2024-06-02 00:00:00")
    third = snap.ingest_snapshot(spark, tx.limit(0), store, at="2024-06-03 00:00:00")
    assert (first, second, third) == (1, 2, 3)
    one = snap.read_snapshot(spark, store, 1)
    assert one.count() == 4
    assert {r.downloaded_at.microsecond for r in one.collect()} == {1}
    assert [tuple(r) for r in snap.compare_snapshots(spark, store, 1, 2).collect()] == [(1, 2, 4, 6, 2)]
    assert snap.compare_snapshots(spark, store, 1, 3).count() == 0
    listed = [(r.download_id, r.transactions) for r in snap.list_snapshots(spark, store).collect()]
    assert listed == [(2, 6), (1, 4)]
    assert snap.read_latest_snapshot(spark, store).count() == 0
    assert snap.read_snapshot(spark, store, None).count() == 0


def test_an_unlogged_copy_is_invisible_and_then_replaced(spark, work):
    store = snap.SnapshotStore.at(work)
    tx = fx.transactions(spark)
    snap.ingest_snapshot(spark, tx.limit(2), store, at="2024-06-01 00:00:00")
    stray = snap.stamp_snapshot(tx, 2, "2024-06-01 01:00:00").drop("download_id")
    stray.write.parquet(f"{store.history}/download_id=2")
    assert snap.read_snapshot(spark, store, 2).count() == 0
    assert snap.read_latest_snapshot(spark, store).count() == 2
    assert [r.download_id for r in snap.list_snapshots(spark, store).collect()] == [1]
    assert snap.ingest_snapshot(spark, tx.limit(3), store, at="2024-06-02 00:00:00") == 2
    assert snap.read_snapshot(spark, store, 2).count() == 3
    assert snap.read_snapshot(spark, store, 1).count() == 2


def test_load_or_ingest_only_downloads_when_nothing_is_logged(spark, work):
    store = snap.SnapshotStore.at(work)
    tx = fx.transactions(spark)
    assert snap.load_or_ingest(spark, tx, store, at="2024-06-01 00:00:00").count() == 6
    assert snap.load_or_ingest(spark, tx.limit(1), store).count() == 6
    assert snap.logged_ids(spark, store) == [1]


def test_stamp_is_one_instant_whatever_the_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamped = snap.stamp_snapshot(fx.transactions(spark), 7, "2025-07-01 12:00:00.000001")
        values = {(r.download_id, r.downloaded_at.isoformat()) for r in stamped.collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert values == {(7, "2025-07-01T12:00:00.000001")}


def test_reading_one_download_prunes_to_its_partition(spark, work):
    store = snap.SnapshotStore.at(work)
    tx = fx.transactions(spark)
    snap.ingest_snapshot(spark, tx, store, at="2024-06-01 00:00:00")
    snap.ingest_snapshot(spark, tx, store, at="2024-06-02 00:00:00")
    plan = snap.read_snapshot(spark, store, 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(download_id" in plan and "= 2)" in plan


def test_dashboard_refresh_logs_before_reading(spark, work):
    store = snap.SnapshotStore.at(work)
    tx = fx.transactions(spark)
    snap.ingest_snapshot(spark, tx.limit(2), store, at="2024-06-01 00:00:00")
    stacked = reports.dashboard_tables(spark, store, tx, refresh=True, at="2024-06-02 00:00:00")
    kpis = {r.metric: r.value for r in stacked.where(F.col("section") == "kpis").collect()}
    assert kpis["transactions"] == 6.0 and snap.logged_ids(spark, store) == [1, 2]
    sections = {r.section for r in stacked.select("section").distinct().collect()}
    assert sections == {"kpis", "products", "payments", "hours", "weekdays"}


def test_reports_on_empty_input_do_not_fail(spark, work):
    store = snap.SnapshotStore.at(work)
    empty = fx.transactions(spark, [])
    board = {(r.section, r.metric): r.value for r in reports.dashboard_tables(spark, store).collect()}
    assert board[("kpis", "transactions")] == 0.0 and board[("kpis", "mean")] is None
    report = reports.sales_report(spark, empty, store, at="2024-06-01 00:00:00").collect()
    summary = {r.metric: r.value for r in report if r.section == "summary"}
    assert summary["transactions"] == 0.0 and summary["revenue"] == 0.0 and summary["median"] is None
    assert not [r for r in report if r.section == "histogram"]
    assert snap.logged_ids(spark, store) == [1]


def test_the_given_stores_unlogged_download_stays_invisible(spark, data_dir):
    from tillsight.plans import folder_jobs

    folder = f"{data_dir}/sf0.01"
    store = folder_jobs.given_store(folder)
    stored = {r.download_id for r in snap.read_history(spark, store).select("download_id").distinct().collect()}
    assert 6 in stored and 6 not in snap.logged_ids(spark, store)
    assert folder_jobs.read_snapshot(spark, folder, 6).count() == 0
    assert folder_jobs.compare_snapshots(spark, folder, 1, 6).count() == 0
    assert 6 not in {r.download_id for r in folder_jobs.list_snapshots(spark, folder).collect()}
    assert {r.download_id for r in folder_jobs.read_latest_snapshot(spark, folder).select("download_id").distinct().collect()} == {5}
    assert folder_jobs.next_download_id(spark, folder).first().next_id == 6


def test_downloads_kept_as_plain_files_stay_readable_after_an_ingest(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    given, store = folder_jobs.given_store(folder), snap.SnapshotStore.at(str(tmp_path))
    snap.read_history(spark, given).write.parquet(store.history)
    snap.read_log(spark, given).write.parquet(store.log)
    before = {r.download_id: r.transactions for r in snap.list_snapshots(spark, store).collect()}
    source = snap.read_snapshot(spark, store, 2)
    new = snap.ingest_snapshot(spark, source, store)
    after = {r.download_id: r.transactions for r in snap.list_snapshots(spark, store).collect()}
    assert after == before | {new: before[2]}
    assert snap.read_snapshot(spark, store, 2).exceptAll(snap.read_snapshot(spark, given, 2)).isEmpty()


def test_a_store_of_two_single_files_takes_downloads(spark, data_dir, tmp_path):
    given = f"{data_dir}/sf0.001"
    for name in ("sales_transactions_raw", "download_log"):
        shutil.copy(f"{given}/{name}.parquet", tmp_path / f"{name}.parquet")
    store = folder_jobs.given_store(str(tmp_path))
    before = {r.download_id: r.transactions for r in snap.list_snapshots(spark, store).collect()}
    tx = fx.transactions(spark)
    assert snap.ingest_snapshot(spark, tx, store, at="2025-07-01 00:00:00") == 6
    assert snap.ingest_snapshot(spark, tx.limit(2), store, at="2025-07-02 00:00:00") == 7
    assert {r.download_id: r.transactions for r in snap.list_snapshots(spark, store).collect()} == before | {6: 6, 7: 2}
    assert snap.read_latest_snapshot(spark, store).count() == 2


def test_a_history_file_with_an_empty_log_file_gets_a_first_download(spark, data_dir, tmp_path):
    empty = spark.createDataFrame([], DOWNLOAD_LOG_SCHEMA)
    shutil.copy(f"{data_dir}/sf0.001/sales_transactions_raw.parquet", tmp_path / "history")
    pq.write_table(empty.toArrow(), tmp_path / "log")
    store = snap.SnapshotStore(str(tmp_path / "history"), str(tmp_path / "log"))
    tx = fx.transactions(spark)
    for _ in range(2):
        assert snap.load_or_ingest(spark, tx, store).count() == 6
    assert snap.logged_ids(spark, store) == [1]


def test_one_read_feeds_the_store_and_the_replica(spark, work):
    store = snap.SnapshotStore.at(f"{work}/store")
    states = [fx.HAND_ROWS[:3], fx.HAND_ROWS]
    for number, rows in enumerate(states, start=1):
        captured = capture_table(spark, fx.transactions(spark, rows), store, f"{work}/replica", "sales")
        assert (captured.download_id, captured.synced.batch_id) == (number, number)
    for number, rows in enumerate(states, start=1):
        kept = snap.read_snapshot(spark, store, number).select(*TRANSACTION_COLUMNS).collect()
        assert Counter(map(tuple, kept)) == Counter(rows)
    mark = max(row[3] for row in states[0])
    replica = replication.read_synced(spark, f"{work}/replica", "sales").collect()
    newer = [row for row in states[1] if row[3] > mark]
    assert Counter(tuple(r)[:10] for r in replica if r.batch_id == 2) == Counter(newer)
