"""Incremental and full-refresh replication: marks, commits, restarts, look-back."""

from __future__ import annotations

import datetime as _dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillsight.plans import replication as repl


def _ids(df):
    return sorted((r.transactionid or "NULL", r.batch_id) for r in df.collect())


def test_strict_sync_misses_rows_at_the_mark_and_keys_catch_them(spark, work):
    tx = fx.transactions(spark)
    first_four = fx.transactions(spark, fx.HAND_ROWS[:4])
    strict, keyed = f"{work}/strict", f"{work}/keyed"
    for root, kwargs in ((strict, {}), (keyed, {"key": "transactionid", "lookback": _dt.timedelta(days=2)})):
        repl.incremental_sync(spark, first_four, root, "tx", **kwargs)
        repl.incremental_sync(spark, tx, root, "tx", **kwargs)
    assert _ids(repl.read_synced(spark, strict, "tx")) == [
        ("1000", 1), ("1001", 1), ("1003", 2), ("998", 1), ("999", 1)
    ]
    assert _ids(repl.read_synced(spark, keyed, "tx")) == [
        ("1000", 1), ("1001", 1), ("1003", 2), ("998", 1), ("999", 1), ("NULL", 2)
    ]


def test_rerun_on_an_unchanged_source_adds_and_logs_nothing(spark, work):
    tx = fx.transactions(spark)
    first = repl.incremental_sync(spark, tx, work, "tx")
    again = repl.incremental_sync(spark, tx, work, "tx")
    assert (first.batch_id, first.rows) == (1, 6)
    assert (again.batch_id, again.rows) == (None, 0)
    assert again.watermark == first.watermark == _dt.datetime(2024, 6, 3, 8, 0)
    assert [b.batch_id for b in repl.logged_batches(spark, work, "tx")] == [1]
    assert repl.read_synced(spark, work, "tx").count() == 6


def test_a_stop_before_the_log_row_loses_and_doubles_nothing(spark, work):
    rows = fx.HAND_ROWS
    state1, state2 = fx.transactions(spark, rows[:2]), fx.transactions(spark, rows)
    repl.incremental_sync(spark, state1, work, "tx")
    repl.write_batch(spark, repl.prepare_batch(spark, state2, work, "tx"))
    assert repl.read_synced(spark, work, "tx").count() == 2
    repl.incremental_sync(spark, state2, work, "tx")
    assert _ids(repl.read_synced(spark, work, "tx")) == [
        ("1000", 2), ("1001", 2), ("1003", 2), ("998", 1), ("999", 1), ("NULL", 2)
    ]


def test_a_target_without_logged_batches_counts_as_absent(spark, work):
    tx = fx.transactions(spark)
    tx.limit(3).write.parquet(repl.batch_path(work, "tx", 1))
    assert repl.read_synced(spark, work, "tx") is None
    result = repl.incremental_sync(spark, tx, work, "tx")
    assert (result.batch_id, result.rows) == (1, 6)
    assert repl.read_synced(spark, work, "tx").count() == 6


def test_full_refresh_reads_only_the_latest_version(spark, work):
    db = "refresh_test_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{work}/catalog'")
    tx = fx.transactions(spark)
    assert repl.full_refresh(spark, tx, work, "tx", f"{db}.tx") == (1, 6)
    assert repl.full_refresh(spark, tx.limit(2), work, "tx", f"{db}.tx") == (2, 2)
    assert spark.table(f"{db}.tx").count() == 2
    assert repl.read_current_version(spark, work, "tx").count() == 2
    assert repl.read_current_version(spark, work, "other") is None
    repl.full_refresh(spark, fx.customers(spark), work, "tx", f"{db}.tx")
    assert spark.table(f"{db}.tx").columns == ["customerid", "gender"]


def test_replicate_second_run_writes_no_incremental_rows(spark, work):
    sources = {"sales_customers": fx.customers(spark), "sales_transactions": fx.transactions(spark)}
    runs = [
        {r.table: (r.mode, r.rows, r.watermark) for r in repl.replicate(
            spark, sources, work, ["sales_customers"], {"sales_transactions": "datetime"}
        ).collect()}
        for _ in range(2)
    ]
    mark = _dt.datetime(2024, 6, 3, 8, 0)
    assert runs[0] == {"sales_customers": ("full", 5, None), "sales_transactions": ("incremental", 6, mark)}
    assert runs[1] == {"sales_customers": ("full", 5, None), "sales_transactions": ("incremental", 0, mark)}


def test_extract_is_strict_and_pushed_to_the_scan(spark, work):
    fx.transactions(spark).write.parquet(f"{work}/tx")
    src = spark.read.parquet(f"{work}/tx")
    picked = repl.incremental_extract(src, "datetime", "2024-06-01 12:30:00")
    assert [r.transactionid for r in picked.collect()] == ["1003"]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(datetime), GreaterThan(datetime," in plan
    assert repl.incremental_extract(src, "datetime", None).count() == 6


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=5), min_size=1, max_size=4))
def test_any_in_order_split_equals_one_full_load(spark, tmp_path_factory, cuts):
    root = str(tmp_path_factory.mktemp("split"))
    base = _dt.datetime(2024, 1, 1)
    rows = [
        (str(i), 1, 1, base + _dt.timedelta(hours=i), "A", 1, None, None, "visa", "1")
        for i in range(sum(cuts))
    ]
    end = 0
    for size in cuts:
        end += size
        repl.incremental_sync(spark, fx.transactions(spark, rows[:end]), root, "tx")
    loaded = repl.read_synced(spark, root, "tx")
    assert sorted(int(r.transactionid) for r in loaded.collect()) == list(range(sum(cuts)))
    assert loaded.select(F.max("batch_id")).first()[0] == len(cuts)


def test_pruned_lookback_matches_the_full_key_check(spark, tmp_path_factory):
    rows = fx.HAND_ROWS
    late = list(rows) + [
        # Made-up late row: a new id whose time falls inside the window, plus a second NULL id.
        ("2000", 4, 10, _dt.datetime(2024, 6, 2, 9, 0), "A", 1, None, None, "visa", "1"),
        (None, 4, 10, _dt.datetime(2024, 6, 2, 10, 0), "A", 1, None, None, "visa", "1"),
    ]
    results = []
    for prune in (False, True):
        root = str(tmp_path_factory.mktemp("prune"))
        for state in (rows[:2], rows, late):
            repl.incremental_sync(
                spark, fx.transactions(spark, state), root, "tx",
                key="transactionid", lookback=_dt.timedelta(days=2), prune_batches=prune,
            )
        results.append(_ids(repl.read_synced(spark, root, "tx")))
    assert results[0] == results[1]
    assert ("2000", 3) in results[1] and results[1].count(("NULL", 2)) == 1


def test_recover_target_reads_only_logged_batches(spark, work):
    tx = fx.transactions(spark)
    tx.write.parquet(repl.batch_path(work, "tx", 4))
    assert repl.recover_target(spark, work, "tx") is None
    repl.incremental_sync(spark, tx.limit(2), work, "tx")
    assert repl.recover_target(spark, work, "tx").count() == 2


def test_frozen_upper_bound_defers_rows_that_arrive_during_a_run(spark, work):
    rows = fx.HAND_ROWS
    source = fx.transactions(spark, rows[:3])
    first = repl.incremental_sync(spark, source, work, "tx", freeze=True)
    assert first.rows == 3
    # Made-up live insert: a new row with a time before the others appears in the source.
    grown = fx.transactions(spark, rows)
    second = repl.incremental_sync(spark, grown, work, "tx", freeze=True)
    assert second.rows == 3 and second.watermark == _dt.datetime(2024, 6, 3, 8, 0)
    with_nulls = fx.transactions(spark, [r[:3] + (None,) + r[4:] for r in rows[:2]] + rows[2:])
    fresh = str(work) + "/fresh"
    assert repl.incremental_sync(spark, with_nulls, fresh, "tx", freeze=True).rows == 6


def test_parallel_replication_gives_the_same_report(spark, tmp_path_factory):
    sources = {
        "sales_customers": fx.customers(spark),
        "sales_franchises": fx.franchises(spark),
        "media_customer_reviews": fx.reviews(spark),
        "sales_transactions": fx.transactions(spark),
    }
    full = ["sales_customers", "sales_franchises", "media_customer_reviews"]
    reports = []
    for parallel in (1, 3):
        root = str(tmp_path_factory.mktemp("parallel"))
        out = repl.replicate(spark, sources, root, full, {"sales_transactions": "datetime"}, parallel=parallel)
        reports.append(sorted(tuple(r) for r in out.collect()))
        for table in full:
            assert repl.read_current_version(spark, root, table).count() == sources[table].count()
    assert reports[0] == reports[1]
