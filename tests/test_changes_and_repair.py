"""Changed and removed sales, and replicas that lost some, against plain Python bags of rows.  All sales are made up."""

from __future__ import annotations

import datetime as _dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests import fixtures as fx
from tillsight.plans import changes as ch
from tillsight.plans import replication as repl
from tillsight.plans.repair import repair_replica
from tillsight.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

FEED_SCHEMA = "change_id long, deleted boolean, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA)


def sale(draw, key):
    day = None if draw.random() < 0.1 else _dt.datetime(2024, 5, draw.randint(1, 9), draw.randint(0, 23))
    total = draw.choice([None, Decimal("3.000"), Decimal("6.500")])
    return (key, draw.randint(1, 3), None, day, draw.choice(["A", "B ", None]), 1, Decimal("3.000"), total, "visa", "0012")


def made_sales(draw, n):
    rows = [sale(draw, draw.choice([None, *map(str, range(998, 1040))])) for _ in range(n)]
    return rows + rows[:5]


def made_feed(draw, n):
    """Changes with growing ids, some delivered twice, in mixed order."""
    feed = []
    for change_id in range(1, n + 1):
        key, deleted = str(draw.randint(990, 1045)), draw.random() < 0.3
        feed.append((change_id, deleted, key, *([None] * 9 if deleted else sale(draw, key)[1:])))
    feed += draw.choices(feed, k=n // 5)
    draw.shuffle(feed)
    return feed


def after(rows, feed):
    last = {}
    for change in feed:
        last[change[2]] = max(last.get(change[2], change), change, key=lambda c: c[0])
    return Counter([r for r in rows if r[0] is None or r[0] not in last] + [c[2:] for c in last.values() if not c[1]])


def held(spark, root, table="sales"):
    return Counter(tuple(r) for r in repl.read_synced(spark, root, table).select(*TRANSACTION_COLUMNS).collect())


def test_the_newest_change_of_a_sale_wins_in_any_order_of_delivery(spark, work):
    draw = random.Random(7)
    rows, feed = made_sales(draw, 80), made_feed(draw, 60)
    half = len(feed) // 2
    orders = {"whole": [feed], "again": [feed, feed], "parts": [feed[:half], feed[half:]], "back": [feed[half:], feed[:half], feed]}
    for name, parts in orders.items():
        root = f"{work}/{name}"
        repl.incremental_sync(spark, fx.transactions(spark, rows), root, "sales")
        results = [ch.apply_changes(spark, spark.createDataFrame(part, FEED_SCHEMA), root, "sales") for part in parts]
        assert held(spark, root) == after(rows, feed), name
        if name in ("again", "back"):
            assert (results[-1].batch_id, results[-1].rows) == (None, 0)


def test_only_days_with_changed_sales_are_written(spark, work):
    rows = [fx._row(str(i), 1, 10, _dt.datetime(2024, 5, 1 + i % 4, 9), "A", 1, "3", "visa") for i in range(40)]
    repl.incremental_sync(spark, fx.transactions(spark, rows), work, "sales")
    moved = (1, False, *rows[0][:3], _dt.datetime(2024, 5, 3, 10), *rows[0][4:])
    absent = (2, True, "77", *[None] * 9)
    result = ch.apply_changes(spark, spark.createDataFrame([moved, absent], FEED_SCHEMA), work, "sales")
    assert (result.batch_id, result.rows) == (2, 20)
    log = repl.logged_batches(spark, work, "sales")[-1]
    assert log.restated_days == [_dt.date(2024, 5, 1), _dt.date(2024, 5, 3)] and log.changes == 2
    assert held(spark, work) == Counter([*rows[1:], moved[2:]])


def test_removing_every_sale_or_none_leaves_a_readable_replica(spark, work):
    rows = fx.HAND_ROWS[:2]
    repl.incremental_sync(spark, fx.transactions(spark, rows), work, "sales")
    removals = [(i, True, row[0], *[None] * 9) for i, row in enumerate(rows)]
    assert ch.apply_changes(spark, spark.createDataFrame([(9, True, "5", *[None] * 9)], FEED_SCHEMA), work, "sales").rows == 0
    assert held(spark, work) == Counter(rows)
    ch.apply_changes(spark, spark.createDataFrame(removals, FEED_SCHEMA), work, "sales")
    assert held(spark, work) == Counter()
    with pytest.raises(ValueError, match="no finished batch"):
        ch.apply_changes(spark, spark.createDataFrame([], FEED_SCHEMA), work, "other")


def test_a_stop_before_the_log_row_leaves_the_changes_for_the_next_run(spark, work, monkeypatch):
    draw = random.Random(3)
    rows, feed = made_sales(draw, 30), made_feed(draw, 20)
    repl.incremental_sync(spark, fx.transactions(spark, rows), work, "sales")
    changes = spark.createDataFrame(feed, FEED_SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(ch, "commit_batch", lambda *_: None)
        ch.apply_changes(spark, changes, work, "sales")
    assert held(spark, work) == Counter(rows)
    ch.apply_changes(spark, changes, work, "sales")
    assert held(spark, work) == after(rows, feed)


def test_repair_reports_and_mends_each_day_that_differs(spark, work):
    draw = random.Random(11)
    rows = made_sales(draw, 120)
    lost, extra = rows[:9], [sale(draw, str(i)) for i in range(6)] + [rows[20]]
    repl.incremental_sync(spark, fx.transactions(spark, rows[9:] + extra), work, "sales")
    source = fx.transactions(spark, rows)
    report = {r.day: tuple(r)[1:] for r in repair_replica(spark, source, work, "sales").collect()}

    def per_day(bag):
        days = Counter()
        for row, n in bag.items():
            days[row[3] and row[3].date()] += n
        return days

    ours, theirs = Counter(rows), Counter(rows[9:] + extra)
    sides = [per_day(bag) for bag in (ours, theirs, ours - theirs, theirs - ours)]
    assert report == {day: tuple(side[day] for side in sides) for day in sides[0] | sides[1]}
    assert len(lost) > 0 and held(spark, work) == ours

    again = repair_replica(spark, source, work, "sales").collect()
    assert all(r.missing == r.surplus == 0 and r.source_rows == r.replica_rows for r in again)
    assert len(repl.logged_batches(spark, work, "sales")) == 2


def test_repair_tells_swapped_nulls_apart(spark, work):
    mine, theirs = list(fx.HAND_ROWS[0]), list(fx.HAND_ROWS[0])
    mine[4], mine[8] = "visa", None
    theirs[4], theirs[8] = None, "visa"
    repl.incremental_sync(spark, fx.transactions(spark, [tuple(theirs)]), work, "sales")
    report = repair_replica(spark, fx.transactions(spark, [tuple(mine)]), work, "sales").first()
    assert (report.missing, report.surplus) == (1, 1) and held(spark, work) == Counter([tuple(mine)])


def test_a_named_table_shows_finished_batches_only(spark, work):
    rows = fx.HAND_ROWS
    spark.sql(f"CREATE DATABASE batches_db LOCATION '{work}/catalog'")
    name = "batches_db.sales"

    def shown():
        return Counter(tuple(r) for r in spark.table(name).select(*TRANSACTION_COLUMNS).collect())

    repl.publish_batches(spark, work, "sales", name)
    assert not spark.catalog.tableExists(name)
    repl.incremental_sync(spark, fx.transactions(spark, rows[:2]), work, "sales", catalog_table=name)
    assert shown() == Counter(rows[:2])
    repl.write_batch(spark, repl.prepare_batch(spark, fx.transactions(spark, rows), work, "sales"))
    assert shown() == Counter(rows[:2])
    repl.incremental_sync(spark, fx.transactions(spark, rows), work, "sales")
    assert shown() == Counter(rows[:2])
    repl.incremental_sync(spark, fx.transactions(spark, rows), work, "sales", catalog_table=name)
    assert shown() == Counter(rows)
    assert {r.batch_id for r in spark.table(name).where("batch_id = 2").collect()} == {2}
    repl.incremental_sync(spark, fx.transactions(spark, rows), work, "other")
    with pytest.raises(ValueError, match="another table"):
        repl.publish_batches(spark, work, "other", name)
    repair_replica(spark, fx.transactions(spark, rows[1:]), work, "sales")
    with pytest.raises(ValueError, match="restated"):
        repl.publish_batches(spark, work, "sales", name)
