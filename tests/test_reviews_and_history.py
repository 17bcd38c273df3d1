"""Review pieces, their search, and the history of sales on hand-made rows, invented for the tests."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import pytest

from tests import fixtures as fx
from tests.duck import connect, same_rows
from tillsight.operators import reviews as rv
from tillsight.plans import folder_jobs, history, snapshots
from tillsight.plans.folder_jobs import given_store

DAY = _dt.datetime(2024, 5, 6)
CHUNKS = "chunk_id bigint, review_id bigint, franchiseid bigint, review_date timestamp_ntz, chunk_index int, chunked_text string, review_uri string"


def reviews(spark, *rows):
    return spark.createDataFrame([(key, store, DAY, text) for key, store, text in rows], "review_id bigint, franchiseid bigint, review_date timestamp_ntz, review string")


def chunks(spark, *rows):
    return spark.createDataFrame([(key, review, 1, DAY, i, text, "old") for key, review, i, text in rows], CHUNKS)


def test_known_pieces_keep_their_id_and_others_get_new_ones(spark):
    long = " ".join(str(i) for i in range(121))
    given = reviews(spark, (1, 10, " good\t\nbread "), (2, None, "good bread"), (3, 10, long), (4, 10, None), (5, 10, " \r\n"), (6, 10, "a b c"))
    present = chunks(spark, (7, 1, 0, "good bread"), (5, 1, 0, "good bread"), (7, 1, 0, "good bread"), (8, 2, 0, "bad bread"), (9, 9, 0, "gone"), (4, 3, 2, "120"))
    found = {(r.review_id, r.chunk_index): r for r in rv.refreshed_chunks(given, present).collect()}
    assert {key: r.chunked_text for key, r in found.items()} == {
        (1, 0): "good bread", (2, 0): "good bread", (6, 0): "a b c",
        (3, 0): " ".join(map(str, range(60))), (3, 1): " ".join(map(str, range(60, 120))), (3, 2): "120",
    }
    assert found[1, 0].chunk_id == 5 and found[3, 2].chunk_id == 4
    new = [found[key].chunk_id for key in ((2, 0), (3, 0), (3, 1), (6, 0))]
    assert len(set(new)) == 4 and min(new) > 9
    assert found[1, 0].review_uri == "rv://reviews/10/1" and found[2, 0].review_uri is None and found[1, 0].franchiseid == 10


def test_an_empty_chunk_table_is_filled(spark):
    assert rv.refreshed_chunks(reviews(spark, (1, 1, "a")), chunks(spark)).first().chunk_id > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_second_refresh_changes_nothing_and_no_word_is_lost(spark, data_dir, work, folder):
    given = spark.read.parquet(f"{data_dir}/{folder}/media_customer_reviews.parquet")
    folder_jobs.refreshed_chunks(spark, f"{data_dir}/{folder}").write.parquet(f"{work}/chunks")
    once = spark.read.parquet(f"{work}/chunks")
    rows = once.collect()
    assert Counter(rows) == Counter(rv.refreshed_chunks(given, once).collect())
    assert len({r.chunk_id for r in rows}) == len(rows)
    texts = {}
    for r in sorted(rows, key=lambda r: r.chunk_index):
        texts.setdefault(r.review_id, []).extend(r.chunked_text.split(" "))
    space = str.maketrans("\t\n\v\f\r", "     ")
    words = {r.review_id: [w for w in (r.review or "").translate(space).split(" ") if w] for r in given.collect()}
    assert texts == {key: found for key, found in words.items() if found}


def test_pieces_are_ranked_by_their_words(spark):
    tx = fx.transactions(spark, [fx._row("1", 1, 1, DAY, p, 1, "3", "visa") for p in ("Rye Rolls", "rye rolls ", "tea", "--", None)])
    found = rv.search_reviews(tx, chunks(spark, (3, 1, 0, "RYE, rye!"), (1, 1, 1, "rolls"), (2, 2, 0, "rolls"), (4, 3, 0, "fine"), (5, 3, 1, None), (2, 2, 0, "rolls"))).collect()
    score = lambda n, f, length: math.log(1 + (5 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / 1)
    assert [(r.search, r["rank"], r.chunk_id) for r in sorted(found, key=lambda r: r["rank"])] == [("rye rolls", 1, 3), ("rye rolls", 2, 1), ("rye rolls", 3, 2)]
    assert {r.chunk_id: r.score for r in found} == {3: pytest.approx(score(1, 2, 2), abs=1e-6), 1: pytest.approx(score(2, 1, 1), abs=1e-6), 2: pytest.approx(score(2, 1, 1), abs=1e-6)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [("search_reviews", rv.SEARCH_REVIEWS_SQL), ("sale_history", history.SALE_HISTORY_SQL)])
def test_jobs_equal_their_statement(spark, data_dir, folder, name, sql):
    path = f"{data_dir}/{folder}"
    assert same_rows(getattr(folder_jobs, name)(spark, path).collect(), connect(path).execute(sql).fetchall())


def test_runs_end_when_copies_change_or_a_download_lacks_the_sale(spark, work):
    store = snapshots.SnapshotStore.at(work)
    a, b, c = (fx._row(key, 1, 1, DAY, None, 1, None, "visa") for key in "abc")
    for rows in ([a, b, b], [a, b], [a, b, c], [], [a, c], [a]):
        snapshots.ingest_snapshot(spark, fx.transactions(spark, rows), store)
    fx.transactions(spark, [c]).selectExpr("*", "timestamp_ntz'2024-05-06' as downloaded_at").write.parquet(f"{store.history}/download_id=7")
    history.write_sale_history(spark, store, f"{work}/history")
    found = {(r.transactionid, r.copies, r.first_download, r.last_download) for r in spark.read.parquet(f"{work}/history").collect()}
    assert found == {("a", 1, 1, 3), ("a", 1, 5, 6), ("b", 2, 1, 1), ("b", 1, 2, 3), ("c", 1, 3, 3), ("c", 1, 5, 5)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_download_can_be_rebuilt(spark, data_dir, folder):
    store, rebuilt = given_store(f"{data_dir}/{folder}"), folder_jobs.sale_history(spark, f"{data_dir}/{folder}")
    for download in snapshots.logged_ids(spark, store):
        stored = snapshots.read_snapshot(spark, store, download).drop("download_id", "downloaded_at")
        assert Counter(stored.collect()) == Counter(history.download_from_history(rebuilt, download).collect())
