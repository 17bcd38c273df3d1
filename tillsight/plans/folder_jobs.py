"""Jobs bound to a folder of sales tables.

Each function takes a SparkSession and a folder holding one Parquet table per
name (``sales_transactions.parquet``, ``sales_franchises.parquet``, ...), reads
the tables its job needs and returns the job's result as a lazy DataFrame.  These
are the entry points a scheduler calls; the logic lives in the operator modules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cards, cleaning, customers, forecast, generate, references, reviews, sales, scorecards
from tillsight.plans import history, replication, reports
from tillsight.plans import snapshots as snap
from tillsight.sources.tables import read_table, table_path


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_transactions")


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_summary(_tx(spark, folder))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_product(_tx(spark, folder))


def revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_by_payment(_tx(spark, folder))


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_counts(_tx(spark, folder))


def weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_counts(_tx(spark, folder))


def total_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales.total_histogram(_tx(spark, folder))


def next_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    return sales.next_transaction_id(_tx(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(_tx(spark, folder))


def forecast_store_revenue(
    spark: SparkSession, folder: str, start: str = "2024-01-01", until: str = "2025-06-03", days: int = 28
) -> DataFrame:
    return forecast.forecast_store_revenue(
        _tx(spark, folder), _dt.date.fromisoformat(start), _dt.date.fromisoformat(until), days
    )


def predict_returning_customers(
    spark: SparkSession, folder: str, start: str = "2024-01-01", until: str = "2025-06-03", days: int = 28
) -> DataFrame:
    return customers.predict_returning_customers(
        _tx(spark, folder), _dt.date.fromisoformat(start), _dt.date.fromisoformat(until), days
    )


def buying_rules(spark: SparkSession, folder: str) -> DataFrame:
    return customers.buying_rules(_tx(spark, folder))


def card_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_alerts(_tx(spark, folder), read_table(spark, folder, "sales_franchises"))


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    names = {name for table, _, target in references.LINKS for name in (table, target)}
    return references.missing_references({name: read_table(spark, folder, name) for name in names})


def search_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.search_reviews(_tx(spark, folder), read_table(spark, folder, "media_gold_reviews_chunked"))


def refreshed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table as it should be; publish it with ``replication.full_refresh``."""
    chunks = read_table(spark, folder, "media_gold_reviews_chunked")
    return reviews.refreshed_chunks(read_table(spark, folder, "media_customer_reviews"), chunks)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.table_row_counts(
        {name: read_table(spark, folder, name) for name in sales.SOURCE_TABLES}
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue(_tx(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products(_tx(spark, folder))


def top_franchises(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_franchises(_tx(spark, folder), read_table(spark, folder, "sales_franchises"))


def payment_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_share(_tx(spark, folder))


def payment_share_fixed_denominator(spark: SparkSession, folder: str) -> DataFrame:
    """Payment shares against the source report's fixed row count, to reproduce its figures."""
    return sales.payment_share(_tx(spark, folder), denominator=sales.SOURCE_REPORT_DENOMINATOR)


def customer_activity_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_activity_by_gender(
        read_table(spark, folder, "sales_customers"), _tx(spark, folder)
    )


def supplier_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return sales.supplier_ingredients(read_table(spark, folder, "sales_suppliers"))


def reviews_by_franchise(spark: SparkSession, folder: str) -> DataFrame:
    return sales.reviews_by_franchise(
        read_table(spark, folder, "media_customer_reviews"),
        read_table(spark, folder, "sales_franchises"),
    )


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customers_by_country(read_table(spark, folder, "sales_customers"))


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sales.key_metrics(_tx(spark, folder))


def approx_key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_key_metrics(_tx(spark, folder))


def approx_median_total(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_median_total(_tx(spark, folder))


def franchise_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    names = ("sales_franchises", "sales_transactions", "media_customer_reviews", "sales_suppliers")
    return scorecards.franchise_scorecard(*[read_table(spark, folder, name) for name in names])


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.revenue_cube(_tx(spark, folder), read_table(spark, folder, "sales_franchises"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.customer_retention(_tx(spark, folder))


# --------------------------------------------------------------------------- snapshot store


def given_store(folder: str) -> snap.SnapshotStore:
    """The snapshot store kept in ``folder`` as ``sales_transactions_raw`` and ``download_log``."""
    return snap.SnapshotStore(
        history=table_path(folder, "sales_transactions_raw"),
        log=table_path(folder, "download_log"),
    )


def next_download_id(spark: SparkSession, folder: str) -> DataFrame:
    return snap.next_download_id(snap.read_log(spark, given_store(folder)))


def latest_download_id(spark: SparkSession, folder: str) -> DataFrame:
    return snap.latest_download_id(snap.read_log(spark, given_store(folder)))


def snapshot_labels(spark: SparkSession, folder: str) -> DataFrame:
    return snap.snapshot_labels(spark, given_store(folder))


def read_snapshot(spark: SparkSession, folder: str, download_id: int = 2) -> DataFrame:
    return snap.read_snapshot(spark, given_store(folder), download_id)


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snap.read_latest_snapshot(spark, given_store(folder))


def list_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snap.list_snapshots(spark, given_store(folder))


def compare_snapshots(spark: SparkSession, folder: str, first: int = 1, second: int = 2) -> DataFrame:
    return snap.compare_snapshots(spark, given_store(folder), first, second)


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.sale_history(spark, given_store(folder))


def latest_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_and_rows_by_product(snap.read_latest_snapshot(spark, given_store(folder)))


def latest_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.rows_by_hour(snap.read_latest_snapshot(spark, given_store(folder)))


def stamp_snapshot(
    spark: SparkSession, folder: str, download_id: int = 7, at: str = "2025-07-01 12:00:00.000001"
) -> DataFrame:
    return snap.stamp_snapshot(_tx(spark, folder), download_id, at)


def load_or_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Newest logged download of the folder's store (the store has one, so nothing is written)."""
    return snap.load_or_ingest(spark, _tx(spark, folder), given_store(folder))


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_report(spark, _tx(spark, folder), given_store(folder))


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tables without a refresh: reads the store, writes nothing."""
    return reports.dashboard_tables(spark, given_store(folder))


# --------------------------------------------------------------------------- replication marks


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return replication.high_watermark(_tx(spark, folder), "datetime")


def incremental_extract(
    spark: SparkSession, folder: str, mark: str | None = "2025-03-01 00:00:00"
) -> DataFrame:
    return replication.incremental_extract(_tx(spark, folder), "datetime", mark)


# --------------------------------------------------------------------------- generator


def generate_transactions(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many generated rows as the table has, continuing its ids, from its product names."""
    tx = _tx(spark, folder)
    n = tx.count()
    start_id = sales.next_transaction_id(tx).first().next_id
    return generate.generate_transactions(
        spark, n, start_id, generate.product_domain(tx), "2025-07-01 08:00:00", 2.0, seed
    )
