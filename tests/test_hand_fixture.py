"""Analytics on the hand-made dataset, against values worked out by hand."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal as D

import pytest

from tests import fixtures as fx
from tillsight.operators import sales


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_keeps_the_last_microsecond_in_its_month(spark):
    assert tuples(sales.monthly_revenue(fx.transactions(spark))) == [
        ("2024-05", 3, D("300.00")),
        ("2024-06", 3, D("42.00")),
    ]


def test_top_products_breaks_ties_by_name_and_puts_null_revenue_last(spark):
    assert tuples(sales.top_products(fx.transactions(spark))) == [
        ("A", 2, 50, D("150.00")),
        ("B", 1, 50, D("150.00")),
        ("C", 2, 14, D("42.00")),
        ("D", 1, 2, None),
    ]


def test_top_franchises_keeps_namesakes_apart_and_drops_unknown_stores(spark):
    assert tuples(sales.top_franchises(fx.transactions(spark), fx.franchises(spark))) == [
        ("Same", "X", "Y", 2, D("177.00")),
        ("Same", "X", "Y", 3, D("153.00")),
    ]


def test_payment_share_divides_by_the_real_total(spark):
    assert tuples(sales.payment_share(fx.transactions(spark))) == [
        ("visa", 3, D("50.00")),
        ("amex", 2, D("33.33")),
        ("mastercard", 1, D("16.67")),
    ]


def test_payment_share_with_a_fixed_denominator(spark):
    out = {r[0]: r[2] for r in tuples(sales.payment_share(fx.transactions(spark), denominator=3333))}
    assert out == {"visa": D("0.09"), "amex": D("0.06"), "mastercard": D("0.03")}


def test_customer_activity_counts_each_transaction_once_per_gender(spark):
    got = set(tuples(sales.customer_activity_by_gender(fx.customers(spark), fx.transactions(spark))))
    assert got == {("f", 2, 2), ("m", 1, 2), ("x", 1, 0), (None, 1, 0)}


def test_supplier_ingredients_sorted_then_one_null(spark):
    assert tuples(sales.supplier_ingredients(fx.suppliers(spark))) == [
        ("Asia", 4, ["ginger", "rice", None])
    ]


def test_reviews_by_franchise_counts_non_null_text(spark):
    assert tuples(sales.reviews_by_franchise(fx.reviews(spark), fx.franchises(spark))) == [
        ("Same", "X", 1),
        ("Same", "X", 0),
    ]


def test_key_metrics_ignore_nulls(spark):
    (row,) = tuples(sales.key_metrics(fx.transactions(spark)))
    assert row[:2] == (D("342.00"), D("68.40"))
    assert abs(row[2] - 116 / 6) < 1e-12
    assert row[3:] == (4, 3)


def test_sales_summary_and_even_median(spark):
    (row,) = tuples(sales.sales_summary(fx.transactions(spark)))
    assert row == (6, D("342.000"), 68.4, 30.0, D("3.000"), D("150.000"))
    (four,) = tuples(sales.sales_summary(fx.transactions(spark, fx.HAND_ROWS[:4])))
    assert four[3] == 88.5


def test_revenue_by_product_sums_nothing_to_zero(spark):
    assert tuples(sales.revenue_by_product(fx.transactions(spark))) == [
        ("A", D("150.000"), 2),
        ("B", D("150.000"), 1),
        ("C", D("42.000"), 1),
        ("D", D("0.000"), 1),
    ]


def test_hourly_counts_skip_null_ids_and_empty_hours(spark):
    assert tuples(sales.hourly_counts(fx.transactions(spark))) == [(0, 1), (8, 1), (12, 2), (23, 1)]


def test_weekday_counts_label_monday_first(spark):
    assert tuples(sales.weekday_counts(fx.transactions(spark))) == [
        (1, 2, "Mon"),
        (5, 1, "Fri"),
        (6, 1, "Sat"),
        (7, 1, "Sun"),
    ]


def test_histogram_uses_round_bins_and_closes_the_last(spark):
    assert tuples(sales.total_histogram(fx.transactions(spark))) == [
        (0.0, 10.0, 1),
        (10.0, 20.0, 1),
        (30.0, 40.0, 1),
        (140.0, 150.0, 2),
    ]


def test_next_transaction_id_compares_numbers_not_text(spark):
    assert tuples(sales.next_transaction_id(fx.transactions(spark))) == [(1004,)]
    assert tuples(sales.next_transaction_id(fx.transactions(spark, []))) == [(1003333,)]


def test_empty_input_does_not_fail(spark):
    empty = fx.transactions(spark, [])
    assert tuples(sales.sales_summary(empty)) == [(0, D("0.000"), None, None, None, None)]
    assert tuples(sales.key_metrics(empty)) == [(None, None, None, 0, 0)]
    assert tuples(sales.total_histogram(empty)) == []
    assert tuples(sales.monthly_revenue(empty)) == []


def test_bin_layouts_use_round_steps(spark):
    from tillsight.functions.bins import bin_layout

    def layout(low, high):
        values = spark.createDataFrame([(D(low),), (D(high),), (None,)], "v decimal(18,3)")
        first, last, step = spark.range(1).select(bin_layout(values, "v", 20).alias("x")).first().x
        return first, step, (last - first) / step + 1

    assert layout("3", "150") == (0, 10, 15)
    assert layout("-7.5", "-7.5") == (D("-7.5"), D("0.5"), 1)
    assert layout("0", "0") == (0, D("0.05"), 1)
    assert layout("0.001", "0.002")[1:] == (D("0.00005"), 20)
    assert layout("0", "200") == (0, 10, 20)
    assert layout("-999999999999999.999", "999999999999999.999") == (D("-1e15"), D("1e14"), 20)


def test_medians_equal_those_of_sorted_values(spark):
    from statistics import median

    from tillsight.functions.ranks import median_of_counts

    draw = random.Random(2)
    for size in (1, 2, 3, 8, 41, 200):
        values = [D(draw.choice([draw.randint(-9, 9), draw.randint(-(10**9), 10**9)])).scaleb(-3) for _ in range(size)]
        counts = spark.createDataFrame([*Counter(values).items(), (None, 500)], "v decimal(18,3), n long")
        assert median_of_counts(counts, "v", "n").first().median == pytest.approx(float(median(values)))
    assert median_of_counts(counts.where("v is null"), "v", "n").first().median is None
    assert median_of_counts(counts.limit(0), "v", "n").first().median is None


def test_histogram_counts_add_up_on_awkward_values(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.integers(min_value=-20000, max_value=20000), min_size=1, max_size=30))
    def check(thousandths):
        rows = [
            ("1", 1, 1, None, "A", 1, D("3.000"), D(v).scaleb(-3), "visa", "1") for v in thousandths
        ]
        hist = [tuple(r) for r in sales.total_histogram(fx.transactions(spark, rows)).collect()]
        assert sum(r[2] for r in hist) == len(thousandths)
        assert len(hist) <= 21
        for start, end, _ in hist:
            assert start < end
        values = [v / 1000 for v in thousandths]
        assert hist[0][0] <= min(values) and max(values) <= hist[-1][1]

    check()


def test_next_transaction_id_reads_padded_and_signed_numbers(spark):
    base = fx.HAND_ROWS[0]
    # Made-up ids: padded with spaces, zero-led, signed, and two that are not whole numbers.
    ids = [" 1200 ", "0001300", "+1250", "12.5", "abc", None]
    rows = [(i,) + base[1:] for i in ids]
    assert tuples(sales.next_transaction_id(fx.transactions(spark, rows))) == [(1301,)]
