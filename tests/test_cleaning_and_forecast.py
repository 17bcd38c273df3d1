"""Clean sales and revenue forecasts on hand-made rows, invented for the tests."""

from __future__ import annotations

import datetime as _dt
from collections import Counter, defaultdict

import pytest

from tests import fixtures as fx
from tests.duck import connect, same_rows
from tillsight.operators import cleaning
from tillsight.operators.forecast import forecast_store_revenue

DAY = _dt.datetime(2024, 5, 6, 12)


def sale(key, product="Tea", payment="visa", when=DAY, total="3"):
    return fx._row(key, 1, 10, when, product, 1, total, payment)


def cleaned(spark, rows):
    return [(r.transactionid, r.product, r.paymentmethod, r.problem) for r in cleaning.clean_transactions(fx.transactions(spark, rows)).collect()]


def test_rows_that_differ_only_in_spelling_are_one(spark):
    rows = [sale("1"), sale("1", "tea "), sale("1", " TEA", "VISA"), sale("2"), sale("3", "b ", "Amex"), sale("4", "B", "amex"), sale("5", None, None)]
    assert Counter(cleaned(spark, rows)) == Counter(
        [("1", "Tea", "visa", None), ("2", "Tea", "visa", None), ("3", "B", "Amex", None), ("4", "B", "Amex", None), ("5", None, None, None)]
    )


def test_problems_are_named_in_order(spark):
    rows = [sale(None), sale(None), sale(None, when=None), sale("1", when=None), sale("1"), sale("2"), sale("2", total="4"), sale("3", when=None)]
    assert Counter((key, problem) for key, _, _, problem in cleaned(spark, rows)) == Counter(
        {(None, "no id"): 2, ("1", "no time"): 1, ("1", "conflict"): 1, ("2", "conflict"): 2, ("3", "no time"): 1}
    )


def test_clean_and_set_aside_rows_are_separate_tables(spark, work):
    root = f"{work}/sales"
    tx = fx.transactions(spark, [sale("1"), sale("1"), sale("2", when=None)])
    cleaning.write_clean_transactions(tx, root)
    assert [r.transactionid for r in spark.read.parquet(cleaning.clean_path(root)).collect()] == ["1"]
    assert [r.problem for r in spark.read.parquet(cleaning.quarantine_path(root)).collect()] == ["no time"]
    assert cleaning.read_clean_transactions(spark, root).count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_sales_equal_their_statement(spark, data_dir, folder):
    from tillsight.plans import folder_jobs

    expected = connect(f"{data_dir}/{folder}").execute(cleaning.CLEAN_TRANSACTIONS_SQL).fetchall()
    assert same_rows(folder_jobs.clean_transactions(spark, f"{data_dir}/{folder}").collect(), expected)


START, UNTIL = _dt.date(2024, 5, 6), _dt.date(2024, 6, 3)


def made_year():
    """Two stores over four weeks: Sundays sell three times as much, and one store half as much as the other."""
    rows = []
    for d in range(28):
        day = _dt.datetime.combine(START + _dt.timedelta(d), _dt.time(10))
        for store, price in ((10, 20), (11, 10)):
            rows.append(fx._row(str(len(rows)), 1, store, day, "A", 1, str(price * (3 if day.weekday() == 6 else 1)), "visa"))
    return rows


def forecast(spark, rows, **kwargs):
    found = forecast_store_revenue(fx.transactions(spark, rows), START, UNTIL, **kwargs).collect()
    return {(r.franchiseid, r.day): r.forecast for r in found}


def test_regular_sales_are_forecast_exactly(spark):
    found = forecast(spark, made_year(), days=14)
    days = [UNTIL + _dt.timedelta(d) for d in range(14)]
    assert found == {(s, d): pytest.approx(p * (3 if d.weekday() == 6 else 1)) for s, p in ((10, 20), (11, 10)) for d in days}


def test_growth_of_the_chain_carries_on_and_later_sales_do_not_count(spark):
    rows = made_year()
    doubled = [(*r[:7], r[7] * 2, *r[8:]) if r[3].date() >= _dt.date(2024, 5, 20) else r for r in rows]
    found = forecast(spark, doubled, recent_weeks=2)
    assert found[10, _dt.date(2024, 6, 4)] == pytest.approx(40) and len(found) == 56
    later = [fx._row("9", 1, 12, _dt.datetime(2024, 6, 3), "A", 1, "900", "visa"), fx._row("9", 1, None, DAY, "A", 1, "900", "visa")]
    assert forecast(spark, doubled + later, recent_weeks=2) == found


def test_stores_without_totals_get_a_number(spark):
    assert set(forecast(spark, [sale("1", total=None)]).values()) == {0.0}
    assert forecast(spark, []) == {}


def test_forecasts_beat_the_mean_of_each_weekday(spark, data_dir):
    from tillsight.plans import folder_jobs

    folder = f"{data_dir}/sf0.01"
    actual, learnt = defaultdict(float), defaultdict(float)
    for store, day, paid in spark.read.parquet(f"{folder}/sales_transactions.parquet").where("franchiseid is not null and datetime is not null").selectExpr("franchiseid", "to_date(datetime)", "cast(coalesce(totalprice, 0) as double)").collect():
        actual[store, day] += paid
        if _dt.date(2024, 1, 1) <= day < _dt.date(2025, 6, 3):
            learnt[store, day.weekday()] += paid
    weekdays = Counter((_dt.date(2024, 1, 1) + _dt.timedelta(d)).weekday() for d in range(519))
    found = {(r.franchiseid, r.day): r.forecast for r in folder_jobs.forecast_store_revenue(spark, folder).collect()}
    error = sum((value - actual[key]) ** 2 for key, value in found.items())
    simple = sum((learnt[s, d.weekday()] / weekdays[d.weekday()] - actual[s, d]) ** 2 for s, d in found)
    assert len(found) == 28 * len({s for s, _ in learnt}) and error < simple
