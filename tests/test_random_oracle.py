"""Analytics on random dirty tables agree with their DuckDB statements.

The tables are generated for the test: NULLs in every column, refunds, case
and space variants of names, repeated rows, and times on month and day edges.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import duck
from tillsight.operators import sales
from tillsight.plans import folder_jobs
from tillsight.schemas import TRANSACTION_SCHEMA

JOBS = {
    "sales_summary": sales.SALES_SUMMARY_SQL,
    "revenue_by_product": sales.REVENUE_BY_PRODUCT_SQL,
    "revenue_by_payment": sales.REVENUE_BY_PAYMENT_SQL,
    "hourly_counts": sales.HOURLY_COUNTS_SQL,
    "weekday_counts": sales.WEEKDAY_COUNTS_SQL,
    "total_histogram": sales.TOTAL_HISTOGRAM_SQL,
    "next_transaction_id": sales.NEXT_TRANSACTION_ID_SQL,
    "monthly_revenue": sales.MONTHLY_REVENUE_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "payment_share": sales.PAYMENT_SHARE_SQL,
    "key_metrics": sales.KEY_METRICS_SQL,
    "top_franchises": sales.TOP_FRANCHISES_SQL,
}

EDGES = [
    _dt.datetime(2024, 1, 31, 23, 59, 59, 999999),
    _dt.datetime(2024, 2, 1, 0, 0, 0),
    _dt.datetime(2024, 2, 29, 12, 30, 0, 1),
    _dt.datetime(2025, 6, 30, 21, 0, 0),
]


def _maybe(strategy):
    return st.one_of(st.none(), strategy)


row = st.tuples(
    _maybe(st.sampled_from(["1003333", "1003334", " 1003335", "999", "x1", "1003340"])),
    _maybe(st.integers(min_value=1, max_value=4)),
    _maybe(st.integers(min_value=10, max_value=13)),
    _maybe(st.one_of(st.sampled_from(EDGES), st.datetimes(_dt.datetime(2024, 1, 1), _dt.datetime(2025, 6, 30)))),
    _maybe(st.sampled_from(["Bun", "bun", "Bun ", "Tart"])),
    _maybe(st.integers(min_value=-3, max_value=50)),
    _maybe(st.sampled_from([Decimal("3.000"), Decimal("3.250")])),
    _maybe(st.integers(min_value=-9750, max_value=162500).map(lambda v: Decimal(v).scaleb(-3))),
    _maybe(st.sampled_from(["visa", "VISA", "amex", "mastercard"])),
    _maybe(st.sampled_from(["0012345678901234", "4111111111111111"])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40).map(lambda rows: rows + rows[:3]))
def test_random_tables_agree(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("random"))
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/sales_transactions.parquet"
    )
    stores = [(10, "Same", "X", "Y"), (11, "Same", "X", "Y"), (12, "Other", "Z", "Y")]
    spark.createDataFrame(stores, "franchiseid bigint, name string, city string, country string").write.parquet(
        f"{folder}/sales_franchises.parquet"
    )
    con = duckdb.connect()
    for table in ("sales_transactions", "sales_franchises"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet/*.parquet')")
    for name, sql in JOBS.items():
        got = getattr(folder_jobs, name)(spark, folder).collect()
        expected = con.execute(sql).fetchall()
        assert duck.same_rows(got, expected), name
