"""CSV, Parquet folders, guarded appends, manifests, catalog tables and JDBC."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillsight.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from tillsight.sources import catalog, files


def _multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def _odd_rows(spark):
    rows = list(fx.HAND_ROWS)
    # Made-up awkward values: a trailing space, upper case, an empty string and a zero-led card.
    rows.append(("1004", 5, 10, None, "a ", -2, None, None, "VISA", "0012345678901234"))
    rows.append(("1005", None, None, None, "", None, None, None, None, None))
    return fx.transactions(spark, rows)


def test_csv_round_trip_keeps_every_value(spark, work):
    tx = _odd_rows(spark)
    files.export_csv(tx, f"{work}/csv")
    assert _multiset(files.read_csv(spark, f"{work}/csv", TRANSACTION_SCHEMA)) == _multiset(tx)
    text = {r.transactionid: r for r in files.read_csv_text(spark, f"{work}/csv", TRANSACTION_COLUMNS).collect()}
    assert text["998"].datetime == "2024-05-05 23:59:59.999999"
    assert text["999"].datetime == "2024-05-06 00:00:00.000000"
    assert text["998"].cardnumber == "0000000000000012"
    assert text["1004"].product == "a " and text["1004"].quantity == "-2"
    assert text["998"].unitprice == "3.000" and text["1003"].totalprice is None


def test_read_csv_matches_columns_by_header_name(spark, work):
    tx = _odd_rows(spark)
    files.export_csv(tx.select(*reversed(TRANSACTION_COLUMNS)), f"{work}/csv")
    back = files.read_csv(spark, f"{work}/csv", TRANSACTION_SCHEMA)
    assert back.columns == TRANSACTION_COLUMNS
    assert _multiset(back) == _multiset(tx)


def test_read_csv_fails_on_a_value_that_does_not_parse(spark, work):
    bad = spark.createDataFrame([("x", "not a number")], "transactionid string, customerid string")
    files.export_csv(bad, f"{work}/csv")
    schema = TRANSACTION_SCHEMA.__class__(TRANSACTION_SCHEMA.fields[:2])
    with pytest.raises(Exception):
        files.read_csv(spark, f"{work}/csv", schema).collect()


def test_append_rows_rejects_drift_and_changes_nothing(spark, work):
    path = f"{work}/target"
    files.create_empty(spark, path, TRANSACTION_SCHEMA)
    tx = fx.transactions(spark)
    files.append_rows(tx, path)
    for drifted in (tx.withColumn("x", F.lit(1)), tx.withColumn("quantity", F.col("quantity").cast("string"))):
        with pytest.raises(files.SchemaMismatchError):
            files.append_rows(drifted, path)
    files.append_rows(tx, path)
    assert _multiset(spark.read.parquet(path)) == _multiset(tx.unionAll(tx))


def test_write_files_overwrite_then_append(spark, work):
    df = fx.customers(spark)
    files.write_files(df, f"{work}/t", "overwrite")
    files.write_files(df, f"{work}/t", "overwrite")
    files.write_files(df, f"{work}/t", "append")
    assert _multiset(files.read_parquet_dir(spark, f"{work}/t")) == _multiset(df.unionAll(df))


def test_load_manifest_reports_only_the_new_files(spark, work):
    tx = fx.transactions(spark)
    files.write_files(tx.limit(2), f"{work}/t", "overwrite")
    before = files.file_listing(spark, f"{work}/t")
    files.write_files(tx.repartition(3), f"{work}/t", "append")
    manifest = files.load_manifest(spark, f"{work}/t", before).collect()
    old = {r.file for r in before.collect()}
    assert sum(r.rows for r in manifest) == 6 and not old & {r.file for r in manifest}
    import os
    for r in manifest:
        assert r.file.startswith("/") and os.path.getsize(r.file) == r.bytes


def test_load_manifest_names_files_without_rows(spark, work):
    tx = fx.transactions(spark)
    files.write_files(tx, f"{work}/a b", "overwrite")
    before = files.file_listing(spark, f"{work}/a b")
    assert files.load_manifest(spark, f"{work}/a b", before).count() == 0
    files.write_files(tx.limit(0), f"{work}/a b", "append")
    assert [r.rows for r in files.load_manifest(spark, f"{work}/a b", before).collect()] == [0]
    assert sorted(r.rows for r in files.load_manifest(spark, f"{work}/a b").collect())[0] == 0
    assert files.load_manifest(spark, f"{work}/nothing").count() == 0


def test_catalog_replace_create_and_list(spark, work):
    db = f"cat_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/db'")
    catalog.replace_table(fx.franchises(spark), f"{db}.t")
    assert catalog.replace_table(fx.suppliers(spark), f"{db}.t").columns == ["continent", "ingredient"]
    catalog.create_table_if_absent(fx.customers(spark), f"{db}.c")
    assert catalog.create_table_if_absent(fx.customers(spark).limit(1), f"{db}.c").count() == 5
    fx.customers(spark).createOrReplaceTempView("not_listed")
    assert sorted(r.table_name for r in catalog.list_tables(spark, db).collect()) == ["c", "t"]


def test_append_to_table_checks_columns(spark, work):
    db = f"app_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/db'")
    catalog.replace_table(fx.customers(spark), f"{db}.c")
    catalog.append_to_table(fx.customers(spark), f"{db}.c")
    with pytest.raises(files.SchemaMismatchError):
        catalog.append_to_table(fx.customers(spark).withColumn("x", F.lit(1)), f"{db}.c")
    assert spark.table(f"{db}.c").count() == 10


def test_money_text_is_for_display(spark):
    from decimal import Decimal

    from tillsight.functions.money import money_text

    row = spark.createDataFrame([(Decimal("1234.5"),)], "v decimal(18,3)").select(money_text(F.col("v"))).first()
    assert row[0] == "1,234.50"
