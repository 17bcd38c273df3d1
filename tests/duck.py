"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

SALES_TABLES = (
    "sales_transactions",
    "sales_transactions_raw",
    "download_log",
    "sales_customers",
    "sales_franchises",
    "sales_suppliers",
    "media_customer_reviews",
    "media_gold_reviews_chunked",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SALES_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime):
        return v.isoformat()
    return v


def rows(values) -> list:
    return [tuple(_norm(x) for x in r) for r in values]


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> bool:
    a, b = rows(spark_rows), rows(duck_rows)
    if ordered:
        return a == b
    return sorted(a, key=repr) == sorted(b, key=repr)
