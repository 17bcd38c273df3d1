"""Plan shape: pushdown to the scan, top-k, and no Python evaluation in any job."""

from __future__ import annotations

import pytest

from tillsight.plans import folder_jobs

JOBS = [
    "sales_summary", "revenue_by_product", "revenue_by_payment", "hourly_counts", "weekday_counts",
    "total_histogram", "next_transaction_id", "table_row_counts", "monthly_revenue", "top_products",
    "top_franchises", "payment_share", "customer_activity_by_gender", "supplier_ingredients",
    "reviews_by_franchise", "customers_by_country", "key_metrics", "approx_key_metrics",
    "approx_median_total", "list_snapshots", "compare_snapshots", "latest_revenue_by_product",
    "latest_hourly_counts", "sales_report", "dashboard_tables", "generate_transactions",
    "snapshot_labels", "payment_share_fixed_denominator", "read_snapshot", "read_latest_snapshot",
    "stamp_snapshot", "load_or_ingest", "high_watermark", "incremental_extract", "next_download_id",
    "latest_download_id", "franchise_scorecard", "revenue_cube", "customer_retention",
    "clean_transactions", "forecast_store_revenue", "predict_returning_customers", "buying_rules", "card_alerts",
    "missing_references", "search_reviews", "refreshed_chunks", "sale_history",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_jobs_stay_on_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(folder_jobs, name)(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_every_folder_job_is_checked():
    from tillsight import cli

    assert set(cli.job_names()) == set(JOBS)


@pytest.mark.parametrize("name", ["sales_summary", "total_histogram", "sales_report", "dashboard_tables"])
def test_reports_read_their_table_once(spark, data_dir, name):
    df = getattr(folder_jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")
    scans = sum("FileScan parquet" in line for part in final for line in _executed(part))
    assert scans <= 1  # the plan text may show the one read as reused everywhere


def _executed(part: str) -> list[str]:
    """The lines of a plan from where it says that it was carried out."""
    return part.split("== Final Plan ==")[1].splitlines() if "== Final Plan ==" in part else []


def test_top_products_is_a_top_k(spark, data_dir):
    assert "TakeOrderedAndProject" in _plan(folder_jobs.top_products(spark, f"{data_dir}/sf0.001"))


def test_scans_read_only_the_columns_they_need(spark, data_dir):
    plan = _plan(folder_jobs.hourly_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<transactionid:string,datetime:timestamp_ntz>" in plan


def test_extract_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(folder_jobs.incremental_extract(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThan(datetime,2025-03-01T00:00)]" in plan


def test_latest_download_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(folder_jobs.read_latest_snapshot(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(download_id,5)" in plan


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from tillsight import cli

    names = cli.job_names()
    assert "top_products" in names and "given_store" not in names and "_tx" not in names
    out = str(tmp_path / "top")
    assert cli.main(["top_products", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 10
