"""Buying rules, returning customers, card alerts and missing references on hand-made rows, invented for the tests."""

from __future__ import annotations

import datetime as _dt
from itertools import combinations

import pytest

from tests import fixtures as fx
from tests.duck import connect, same_rows
from tillsight.operators import cards, references
from tillsight.operators.customers import buying_rules, predict_returning_customers
from tillsight.plans import folder_jobs

NOON = _dt.datetime(2024, 5, 6, 12)


def bought(customer, product, when=NOON):
    return fx._row("1", customer, 10, when, product, 1, "3", "visa")


def rules(spark, rows, **kwargs):
    found = buying_rules(fx.transactions(spark, rows), **kwargs).collect()
    return {(tuple(r.bought), r.also_bought): (r.customers, pytest.approx(r.confidence), pytest.approx(r.lift)) for r in found}


def counted_rules(baskets: dict, one_in: int) -> dict:
    """The same rules by trying every group of products."""
    held = lambda group: sum(set(group) <= basket for basket in baskets.values())
    products, out = sorted(set().union(*baskets.values())), {}
    for size in range(2, len(products) + 1):
        for group in combinations(products, size):
            if held(group) and held(group) * one_in >= len(baskets):
                for other in group:
                    rest = tuple(p for p in group if p != other)
                    confidence = held(group) / held(rest)
                    out[rest, other] = held(group), confidence, confidence / (held([other]) / len(baskets))
    return out


def test_rules_equal_a_count_of_every_group(spark):
    baskets = {c: {p for i, p in enumerate("abcde") if c * (i + 3) % 7 < 3 + i % 2} or {"a"} for c in range(1, 61)}
    rows = [bought(c, p) for c, basket in baskets.items() for p in basket]
    odd = [bought(1, f" {next(iter(baskets[1])).upper()} "), bought(None, "a"), bought(99, None), rows[0]]
    assert rules(spark, rows + odd) == counted_rules(baskets, 20)
    assert rules(spark, rows + odd, one_in=3) == counted_rules(baskets, 3)


@pytest.mark.parametrize("everyone", [19, 20, 21, 60, 140])
def test_the_least_share_counts_exactly(spark, everyone):
    least = -(-everyone // 20)
    rows = [bought(c, "a") for c in range(everyone)] + [bought(c, "b") for c in range(least)] + [bought(c, "c") for c in range(least - 1)]
    assert set(rules(spark, rows)) == {(("a",), "b"), (("b",), "a")}


def test_no_sales_give_no_rules(spark):
    assert rules(spark, []) == {} == rules(spark, [bought(1, None)])


START, UNTIL = _dt.date(2024, 1, 1), _dt.date(2025, 6, 3)


def chances(spark, rows):
    return {r.customerid: r.probability for r in predict_returning_customers(fx.transactions(spark, rows), START, UNTIL).collect()}


def test_regular_customers_return_more_likely_and_later_sales_do_not_count(spark):
    month = lambda i: _dt.datetime(2025, 6, 2) - _dt.timedelta(28 * i)
    rows = [bought(1, "a", month(i)) for i in range(18)] + [bought(2, "a", month(i)) for i in range(0, 18, 2)]
    rows += [bought(3, "a", _dt.datetime(2024, 1, 2)), bought(None, "a"), bought(4, None, month(3))]
    found = chances(spark, rows)
    assert 1 >= found[1] > found[2] > found[4] > found[3] >= 0 and len(found) == 4
    assert chances(spark, rows + [bought(3, "a", _dt.datetime(2025, 6, 3)), bought(5, "a", _dt.datetime(2025, 6, 9))]) == found
    assert chances(spark, []) == {}


def test_customers_alike_get_one_chance(spark):
    assert chances(spark, [bought(c, "a") for c in range(5)]) == dict.fromkeys(range(5), pytest.approx(1 / 18))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_chances_beat_the_plain_share_of_periods(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    plain = dict(connect(path).execute(
        """SELECT customerid, {'share': count(DISTINCT date_diff('day', DATE '2024-01-16', datetime::DATE) // 28)
               FILTER (datetime >= DATE '2024-01-16' AND datetime < DATE '2025-06-03') / 18,
             'came': coalesce(bool_or(datetime >= DATE '2025-06-03' AND datetime < DATE '2025-07-01'), false)}
           FROM sales_transactions WHERE customerid IS NOT NULL AND datetime >= DATE '2024-01-01'
           GROUP BY customerid HAVING min(datetime) < DATE '2025-06-03'"""
    ).fetchall())
    found = {r.customerid: r.probability for r in folder_jobs.predict_returning_customers(spark, path).collect()}
    assert found.keys() == plain.keys()
    error = sum((found[c] - p["came"]) ** 2 for c, p in plain.items())
    assert error <= sum((p["share"] - p["came"]) ** 2 for p in plain.values())


STORES = [(1, 0.0, 0.0), (2, 0.0, 9.0), (3, 0.0, 0.0), (4, 10.0, 180.0), (5, 10.0, -180.0), (6, 90.0, 5.0), (7, 90.0, 80.0), (8, None, 1.0), (9, float("nan"), 1.0), (10, 0.0, 181.0)]


def alerts(spark, uses):
    rows = [(*fx._row("1", 1, store, when, "a", 1, "3", "visa")[:9], card) for card, store, when in uses]
    stores = spark.createDataFrame(STORES, "franchiseid bigint, latitude double, longitude double")
    found = cards.card_alerts(fx.transactions(spark, rows), stores).collect()
    return {(r.cardnumber, r.from_franchiseid, r.from_time, r.to_franchiseid, r.to_time): r.distance_km for r in found}


def test_cards_used_too_far_apart(spark):
    """Nine degrees on the equator are 1000.754 km: 1 h 6 min 43.017 s at 900 km/h."""
    at = lambda *seconds: NOON + _dt.timedelta(0, *seconds)
    limit = 1000.7543398 / 900 * 3600
    uses = [("a", 1, at(0)), ("a", 2, at(limit - 0.01)), ("b", 1, at(0)), ("b", 2, at(limit + 0.01)), ("c", 1, at(0)), ("c", 3, at(0)), ("c", 3, at(5))]
    uses += [("d", 4, at(0)), ("d", 5, at(0)), ("e", 6, at(0)), ("e", 7, at(0)), ("f", 1, at(0)), ("f", 8, at(1)), ("f", 9, at(2)), ("f", 10, at(3)), ("f", 77, at(4)), ("f", 2, at(5))]
    uses += [(None, 1, at(0)), (None, 2, at(0)), ("g", 1, None), ("g", 2, at(0)), ("h", 2, at(0)), ("h", 1, at(0))]
    found = alerts(spark, uses + uses)
    assert found == {
        ("a", 1, at(0), 2, at(limit - 0.01)): pytest.approx(1000.7543398),
        ("f", 1, at(0), 2, at(5)): pytest.approx(1000.7543398),
        ("h", 1, at(0), 2, at(0)): pytest.approx(1000.7543398),
    }


def test_uses_around_midnight_follow_each_other(spark):
    midnight = _dt.datetime(2024, 5, 7)
    uses = [("a", 1, midnight - _dt.timedelta(0, 60)), ("a", 2, midnight + _dt.timedelta(0, 60)), ("a", 1, midnight + _dt.timedelta(0, 90)), ("a", 2, midnight + _dt.timedelta(3))]
    assert [k[1:4:2] for k in sorted(alerts(spark, uses), key=lambda k: k[2])] == [(1, 2), (2, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [("card_alerts", cards.CARD_ALERTS_SQL), ("missing_references", references.MISSING_REFERENCES_SQL)])
def test_jobs_equal_their_statement(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    assert same_rows(getattr(folder_jobs, name)(spark, path).collect(), connect(path).execute(sql).fetchall())


def test_lost_ids_are_listed_with_their_rows(spark):
    ids = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} bigint")
    both = lambda a, b, *rows: spark.createDataFrame(list(rows), f"{a} bigint, {b} bigint")
    tables = {
        "sales_transactions": both("customerid", "franchiseid", (1, 10), (2, 11), (2, None), (None, 12)),
        "sales_customers": ids("customerid", 1, 1, None),
        "sales_franchises": both("franchiseid", "supplierid", (10, 5), (11, None), (13, 6)),
        "sales_suppliers": ids("supplierid", 5, 5),
        "media_customer_reviews": both("review_id", "franchiseid", (1, 10), (2, 99)),
        "media_gold_reviews_chunked": both("review_id", "franchiseid", (1, 10), (3, 10), (3, 10)),
    }
    assert {tuple(r) for r in references.missing_references(tables).collect()} == {
        ("sales_transactions", "customerid", 2, 2), ("sales_transactions", "franchiseid", 12, 1), ("sales_franchises", "supplierid", 6, 1),
        ("media_customer_reviews", "franchiseid", 99, 1), ("media_gold_reviews_chunked", "review_id", 3, 2),
    }
