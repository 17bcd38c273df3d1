"""A small hand-made sales dataset with the awkward cases spelled out.

All rows are invented for the tests: a NULL id, a NULL total, a time one
microsecond before midnight at a month's end, namesake stores, a customer listed
twice, a NULL gender, NULL reviews and NULL ingredients.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillsight.schemas import TRANSACTION_SCHEMA

CARD = "0000000000000012"


def _row(tid, cust, store, when, product, qty, total, payment):
    return (
        tid,
        cust,
        store,
        when,
        product,
        qty,
        Decimal("3.000"),
        None if total is None else Decimal(total),
        payment,
        CARD,
    )


HAND_ROWS = [
    _row("998", 1, 10, _dt.datetime(2024, 5, 5, 23, 59, 59, 999999), "A", 1, "3", "visa"),
    _row("999", 1, 10, _dt.datetime(2024, 5, 6, 0, 0, 0), "B", 50, "150", "amex"),
    _row("1000", 2, 11, _dt.datetime(2024, 5, 31, 12, 0, 0), "A", 49, "147", "visa"),
    _row("1001", 3, 11, _dt.datetime(2024, 6, 1, 12, 30, 0), "C", 10, "30", "mastercard"),
    _row(None, 9, 99, _dt.datetime(2024, 6, 1, 12, 30, 0), "C", 4, "12", "visa"),
    _row("1003", 2, 10, _dt.datetime(2024, 6, 3, 8, 0, 0), "D", 2, None, "amex"),
]


def transactions(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(HAND_ROWS if rows is None else rows, TRANSACTION_SCHEMA)


def customers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "f"), (1, "f"), (2, "m"), (3, None), (4, "x")], "customerid bigint, gender string"
    )


def franchises(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(10, "Same", "X", "Y"), (11, "Same", "X", "Y"), (12, "Idle", "Z", "Y")],
        "franchiseid bigint, name string, city string, country string",
    )


def reviews(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(10, "good"), (10, None), (11, None), (99, "orphan")], "franchiseid bigint, review string"
    )


def suppliers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("Asia", "rice"), ("Asia", "rice"), ("Asia", None), ("Asia", "ginger")],
        "continent string, ingredient string",
    )
