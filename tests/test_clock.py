"""Zone-less time helpers: parsing text datetimes and literals."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillsight.functions.clock import ntz_literal, parse_text_datetimes


def test_text_datetimes_parse_to_the_microsecond_in_any_zone(spark):
    tx = fx.transactions(spark)
    as_text = tx.withColumn("datetime", F.col("datetime").cast("string"))
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            parsed = parse_text_datetimes(as_text)
            assert sorted(map(tuple, parsed.collect()), key=repr) == sorted(map(tuple, tx.collect()), key=repr)
        finally:
            spark.conf.unset("spark.sql.session.timeZone")


def test_short_fractions_and_nulls_parse(spark):
    df = spark.createDataFrame([("2024-05-05 23:59:59.5",), ("2024-05-06 00:00:00",), (None,)], "datetime string")
    values = [r.datetime for r in parse_text_datetimes(df).collect()]
    assert values == [_dt.datetime(2024, 5, 5, 23, 59, 59, 500000), _dt.datetime(2024, 5, 6), None]


def test_text_that_is_not_a_timestamp_fails(spark):
    df = spark.createDataFrame([("2024-05-05 12:00:00",), ("yesterday",)], "datetime string")
    with pytest.raises(Exception, match="not a timestamp"):
        parse_text_datetimes(df).collect()


def test_timestamps_pass_through(spark):
    tx = fx.transactions(spark)
    assert parse_text_datetimes(tx) is tx


def test_ntz_literal_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = spark.range(1).select(ntz_literal(_dt.datetime(2025, 7, 1, 12, 0, 0, 1)).alias("t")).first().t
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert value == _dt.datetime(2025, 7, 1, 12, 0, 0, 1)
