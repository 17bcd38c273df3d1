"""References between the sales tables that lead nowhere."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS = (
    ("sales_transactions", "customerid", "sales_customers"),
    ("sales_transactions", "franchiseid", "sales_franchises"),
    ("media_customer_reviews", "franchiseid", "sales_franchises"),
    ("media_gold_reviews_chunked", "franchiseid", "sales_franchises"),
    ("sales_franchises", "supplierid", "sales_suppliers"),
    ("media_gold_reviews_chunked", "review_id", "media_customer_reviews"),
)
"""Referring table, column, table referred to.  The column has the same name in both."""


def missing_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every id that a table refers to but that is missing there, with the number of rows that a join would lose.

    NULL refers to nothing.  Rows are counted per id before the tables meet, so an id that very many rows hold is one row
    by then.
    """

    def missing(table: str, column: str, target: str) -> DataFrame:
        held = tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("row_count"))
        lost = held.join(tables[target].select(column), column, "left_anti")
        return lost.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("bigint").alias("missing_id"), "row_count",
        )

    return reduce(DataFrame.unionByName, (missing(*link) for link in LINKS))


MISSING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
FROM {table} WHERE {column} NOT IN (SELECT {column} FROM {target} WHERE {column} IS NOT NULL) GROUP BY {column}"""
    for table, column, target in LINKS
)
