"""Every folder job with a DuckDB statement returns what DuckDB returns, in order."""

from __future__ import annotations

import pytest

from tests import duck
from tillsight.operators import sales, scorecards
from tillsight.plans import folder_jobs, replication, reports, snapshots

CASES = {
    "sales_summary": sales.SALES_SUMMARY_SQL,
    "revenue_by_product": sales.REVENUE_BY_PRODUCT_SQL,
    "revenue_by_payment": sales.REVENUE_BY_PAYMENT_SQL,
    "hourly_counts": sales.HOURLY_COUNTS_SQL,
    "weekday_counts": sales.WEEKDAY_COUNTS_SQL,
    "total_histogram": sales.TOTAL_HISTOGRAM_SQL,
    "next_transaction_id": sales.NEXT_TRANSACTION_ID_SQL,
    "table_row_counts": sales.TABLE_ROW_COUNTS_SQL,
    "monthly_revenue": sales.MONTHLY_REVENUE_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "top_franchises": sales.TOP_FRANCHISES_SQL,
    "payment_share": sales.PAYMENT_SHARE_SQL,
    "customer_activity_by_gender": sales.CUSTOMER_ACTIVITY_BY_GENDER_SQL,
    "supplier_ingredients": sales.SUPPLIER_INGREDIENTS_SQL,
    "reviews_by_franchise": sales.REVIEWS_BY_FRANCHISE_SQL,
    "customers_by_country": sales.CUSTOMERS_BY_COUNTRY_SQL,
    "key_metrics": sales.KEY_METRICS_SQL,
    "franchise_scorecard": scorecards.FRANCHISE_SCORECARD_SQL,
    "revenue_cube": scorecards.REVENUE_CUBE_SQL,
    "customer_retention": scorecards.CUSTOMER_RETENTION_SQL,
    "next_download_id": snapshots.NEXT_DOWNLOAD_ID_SQL,
    "latest_download_id": snapshots.LATEST_DOWNLOAD_ID_SQL,
    "read_snapshot": snapshots.READ_SNAPSHOT_SQL,
    "read_latest_snapshot": snapshots.READ_LATEST_SNAPSHOT_SQL,
    "list_snapshots": snapshots.LIST_SNAPSHOTS_SQL,
    "compare_snapshots": snapshots.COMPARE_SNAPSHOTS_SQL,
    "latest_revenue_by_product": snapshots.LATEST_REVENUE_BY_PRODUCT_SQL,
    "latest_hourly_counts": snapshots.LATEST_HOURLY_COUNTS_SQL,
    "stamp_snapshot": snapshots.STAMP_SNAPSHOT_SQL,
    "load_or_ingest": snapshots.READ_LATEST_SNAPSHOT_SQL,
    "high_watermark": replication.HIGH_WATERMARK_SQL,
    "incremental_extract": replication.INCREMENTAL_EXTRACT_SQL,
    "sales_report": reports.SALES_REPORT_SQL,
    "dashboard_tables": reports.DASHBOARD_TABLES_SQL,
}

ORDERED = {
    "revenue_by_product",
    "revenue_by_payment",
    "hourly_counts",
    "weekday_counts",
    "total_histogram",
    "monthly_revenue",
    "top_products",
    "top_franchises",
    "payment_share",
    "reviews_by_franchise",
    "customers_by_country",
    "list_snapshots",
    "latest_revenue_by_product",
    "latest_hourly_counts",
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got = getattr(folder_jobs, name)(spark, path).collect()
    expected = duck.connect(path).execute(CASES[name]).fetchall()
    assert duck.same_rows(got, expected, ordered=name in ORDERED)
