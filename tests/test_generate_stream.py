"""The generator, the live feed, running aggregates and the once-per-file loader."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import fixtures as fx
from tillsight.operators import generate, sales
from tillsight.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from tillsight.plans import replication
from tillsight.streaming import feed, landing, running


def _products(spark):
    return spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product string")


def test_generated_rows_keep_their_domains(spark):
    rows = generate.generate_transactions(spark, 3000, 1003333, _products(spark)).collect()
    assert [r.transactionid for r in rows[:2]] == ["1003333", "1003334"]
    assert rows[1].datetime.isoformat() == "2025-07-01T08:00:02"
    assert {r.product for r in rows} == {"P1", "P2", "P3"}
    assert {r.paymentmethod for r in rows} == {"visa", "mastercard", "amex"}
    assert all(1 <= r.quantity <= 50 and r.totalprice == r.quantity * r.unitprice for r in rows)
    assert all(2_000_000 <= r.customerid <= 2_000_299 and 3_000_000 <= r.franchiseid <= 3_000_047 for r in rows)
    assert all(len(r.cardnumber) == 16 and r.cardnumber[0] != "0" for r in rows)
    counts = {}
    for r in rows:
        counts[r.paymentmethod] = counts.get(r.paymentmethod, 0) + 1
    assert min(counts.values()) > 850


def test_generated_rows_do_not_depend_on_partitioning(spark):
    when = F.lit("2025-07-01 08:00:00").cast("timestamp_ntz")
    few = spark.range(0, 500, 1, 1)
    many = spark.range(0, 500, 1, 7)
    a = generate.with_transaction_fields(few, F.col("id"), 5, _products(spark), when).collect()
    b = generate.with_transaction_fields(many, F.col("id"), 5, _products(spark), when).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_large_product_domains_are_joined_not_inlined(spark, monkeypatch):
    monkeypatch.setattr(generate, "INLINE_PRODUCTS_LIMIT", 1)
    joined = generate.generate_transactions(spark, 200, 1, _products(spark)).collect()
    monkeypatch.undo()
    inlined = generate.generate_transactions(spark, 200, 1, _products(spark)).collect()
    assert sorted(map(tuple, joined)) == sorted(map(tuple, inlined))


def test_feed_restarts_without_repeating_or_skipping_ids(spark, work):
    products = _products(spark)
    for stop_at in (4, 9):
        live = feed.transaction_feed(spark, 100, products, rows_per_batch=2, count=9)
        feed.run_until(feed.start_feed(live, f"{work}/t", f"{work}/c"), stop_at)
    rows = spark.read.schema(TRANSACTION_SCHEMA).parquet(f"{work}/t").collect()
    assert sorted(int(r.transactionid) for r in rows) == list(range(100, 109))
    batch = generate.generate_transactions(spark, 9, 100, products).collect()
    drawn = {r.transactionid: r.cardnumber for r in batch}
    assert all(drawn[r.transactionid] == r.cardnumber for r in rows)


def test_running_aggregates_equal_the_batch_jobs_across_a_restart(spark, work):
    tx = fx.transactions(spark)
    for i, piece in enumerate((fx.HAND_ROWS[:3], fx.HAND_ROWS[3:])):
        fx.transactions(spark, piece).write.parquet(f"{work}/landing/part{i}")
        stream = running.transaction_stream(spark, f"{work}/landing/*")
        query = running.publish_complete(
            running.running_monthly_revenue(stream), f"{work}/out", "monthly", f"{work}/ckpt"
        )
        query.awaitTermination()
    got = sorted(tuple(r) for r in running.read_published(spark, f"{work}/out", "monthly").collect())
    assert got == sorted(tuple(r) for r in sales.monthly_revenue(tx).collect())


def test_results_of_a_new_checkpoint_become_current(spark, work):
    fx.transactions(spark, fx.HAND_ROWS[:3]).coalesce(1).write.parquet(f"{work}/landing/a")
    fx.transactions(spark, fx.HAND_ROWS[3:5]).coalesce(1).write.parquet(f"{work}/landing/b")

    def publish(checkpoint):
        stream = running.transaction_stream(spark, f"{work}/landing/*", max_files_per_trigger=1)
        running.publish_complete(running.running_payment_counts(stream), f"{work}/out", "t", f"{work}/{checkpoint}").awaitTermination()
        return sum(r["count"] for r in running.read_published(spark, f"{work}/out", "t").collect())

    assert publish("first") == 5
    fx.transactions(spark, fx.HAND_ROWS[5:]).coalesce(1).write.parquet(f"{work}/landing/c")
    assert publish("second") == 6
    versions = replication.logged_versions(spark, f"{work}/out", "t")
    assert versions == [1, 2, 3, 4, 5]


def test_a_replayed_version_is_written_in_place(spark, work):
    tx = fx.transactions(spark)
    for rows, origin, version in ((2, "q/0", 1), (3, "q/1", 2), (4, "q/0", 1), (5, None, 3)):
        assert replication.write_version(spark, tx.limit(rows), work, "t", origin=origin) == (version, rows)


def test_landing_files_load_once(spark, work):
    tx = fx.transactions(spark)
    fx.transactions(spark, fx.HAND_ROWS[:2]).write.parquet(f"{work}/landing/a")
    args = (f"{work}/landing/*", f"{work}/target", f"{work}/ckpt", TRANSACTION_SCHEMA)
    landing.load_new_files(spark, *args)
    landing.load_new_files(spark, *args)
    fx.transactions(spark, fx.HAND_ROWS[2:]).write.parquet(f"{work}/landing/b")
    landing.load_new_files(spark, *args)
    back = landing.read_loaded(spark, f"{work}/target", TRANSACTION_SCHEMA)
    assert sorted(map(repr, map(tuple, back.select(*TRANSACTION_COLUMNS).collect()))) == sorted(
        map(repr, map(tuple, tx.collect()))
    )
