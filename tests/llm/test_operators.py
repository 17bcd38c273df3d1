"""The corpus operators on small made-up tables with nulls, empty texts, repeated rows and clashing column names."""

import base64
import hashlib
import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tillsight.llm import decontaminate, fuzzy_lines, mixing, near_vectors, quality, sharding, suffix_tree, toxicity, warc
from tillsight.llm.durable import durable, release

DOCS = "doc_id long, text string, source string, kept int, leaks int, shard int"


def docs_of(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, 2, 3) for i, (t, s) in enumerate(zip(texts, sources))], DOCS)


def prose(draw, n, stem="w"):
    return " ".join(f"{stem}{int(draw.paretovariate(0.6)) % 900}" for _ in range(n))


def test_leaks_are_found_in_place_and_clean_texts_left_alone(spark):
    draw = random.Random(1)
    items = [prose(draw, n, "item") for n in (6, 15, 40, 60)]
    edited = items[3].split()
    edited[30] = "changed"
    texts = [prose(draw, 300), f"{prose(draw, 90)} {items[2].upper()} {prose(draw, 50)}", " ".join(edited), items[1], None, "", items[0] + " x"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, "too short"])], "item_id long, text string")
    found = decontaminate.with_leaks(docs_of(spark, texts), benchmark).select("doc_id", F.explode("leaks").alias("x")).collect()
    assert sorted((r.doc_id, r.x.item_id, r.x.first_word) for r in found) == [(1, 2, 90), (2, 3, 0), (3, 1, 0), (6, 0, 0)]
    assert decontaminate.with_leaks(docs_of(spark, texts), benchmark.limit(0)).where("size(leaks) > 0").isEmpty()


def test_leaks_of_long_items_are_found_without_their_beginning(spark):
    words = [f"long{i}" for i in range(16_500)]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    docs = docs_of(spark, [" ".join(words[4096:]), " ".join(words[9000:])])
    found = decontaminate.with_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("x")).collect()
    assert [(r.doc_id, r.x.item_id, r.x.n_words) for r in found] == [(0, 7, 16_500)]


def test_quality_keeps_good_documents_it_has_not_seen(spark):
    draw = random.Random(2)
    good = [i % 4 != 0 for i in range(400)]
    docs = docs_of(spark, [prose(draw, 120, "w" if g else "junk") for g in good])
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.resample(docs, labels).select("doc_id", "kept").collect()}
    assert np.mean([kept[i] == good[i] for i in range(200, 400)]) > 0.97
    assert quality.resample(docs, labels, keep=50).where("kept").count() == 50
    assert quality.resample(docs, labels.limit(0)).where("kept").count() == 400


def test_quality_keeps_all_where_labels_tell_nothing(spark):
    draw = random.Random(9)
    docs = docs_of(spark, [prose(draw, 40) for _ in range(6)] + [None, "", "long " * 100_000])

    def kept(docs, labels):
        return quality.resample(docs, spark.createDataFrame(labels, "doc_id long, quality int")).where("kept").count()

    assert kept(docs.limit(0), [(i, i % 2) for i in range(6)]) == 0
    assert kept(docs, [(i, i % 2) for i in range(1000, 1100)]) == 9
    assert kept(docs, [(3, 1)]) == kept(docs, [(i, 1) for i in range(6)]) == 9


def test_mixture_meets_weights_and_reads_every_document(spark):
    draw = random.Random(3)
    sources = ["big"] * 600 + ["small"] * 100 + [None] * 50
    docs = docs_of(spark, [prose(draw, draw.randint(5, 60)) for _ in sources], sources)
    mixed = mixing.mix_sources(docs, repeats=2.0)
    assert mixed.select("doc_id").distinct().count() == 750
    tokens = lambda frame: {r.source: r.n for r in frame.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    before, after = tokens(docs), tokens(mixed)
    assert after["big"] == before["big"] and after[None] / before[None] == pytest.approx(2, abs=0.05)
    alpha = 1 - math.log(2) / math.log(before["big"] / before[None])
    assert after["small"] / before["small"] == pytest.approx((before["big"] / before["small"]) ** (1 - alpha), abs=0.05)
    half = tokens(mixing.mix_sources(docs, entropy=0.0, budget=sum(before.values()) // 2))
    assert all(half[s] / before[s] == pytest.approx(0.5, abs=0.05) for s in before)
    assert mixing.mix_sources(docs.limit(0), repeats=2.0).isEmpty()


def test_shards_fit_even_with_copies_and_long_texts(spark):
    texts = ["x" * (i % 50) for i in range(2000)] + [None, "", "y" * 5000]
    docs = docs_of(spark, texts)
    copies = spark.range(3000).select(F.lit(9999).cast("long").alias("doc_id"), F.lit("z" * 10).alias("text"), F.lit("a").alias("source"), *[F.lit(0).alias(c) for c in ("kept", "leaks", "shard")])
    rows = sharding.shard_documents(docs.unionByName(copies), 2000).select("shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.shard].append(r.n)
    assert len(rows) == 5003
    assert all(sum(x) <= 2000 or [n for n in x if n] == [5000] for x in sizes.values())
    names = sorted(s for s in sizes if "." not in s)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert {r.shard for r in sharding.shard_documents(docs, 10**9).select("shard").collect()} == {""}


def test_lines_that_differ_slightly_share_a_group(spark):
    draw = random.Random(4)
    line = prose(draw, 80)
    texts = [f"{line}\nother one\n\n", f"first\n{line.upper()}!", None, "", line.replace(" w1 ", " w2 ", 1), prose(draw, 80)]
    rows = fuzzy_lines.line_groups(docs_of(spark, texts)).collect()
    group = {(r.doc_id, r.line_no): (r.group_id, r.kept) for r in rows}
    assert set(group) == {(0, 0), (0, 1), (1, 0), (1, 1), (4, 0), (5, 0)}
    assert group[0, 0][0] == group[1, 1][0] == group[4, 0][0] != group[5, 0][0]
    assert [group[x][1] for x in ((0, 0), (1, 1), (5, 0))] == [True, False, True]


def test_lines_with_one_changed_word_share_a_group(spark):
    draw = random.Random(10)
    pairs = [("short line one", "short lime one"), ("tiny", "tidy")]
    for i in range(200):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(4, 8))) for _ in range(10 + i % 41)]
        place = draw.randrange(len(words))
        pairs.append((" ".join(words), " ".join([*words[:place], "other", *words[place + 1 :]])))
    group = {r.doc_id: r.group_id for r in fuzzy_lines.line_groups(docs_of(spark, [x for pair in pairs for x in pair])).collect()}
    limit = lambda x, y: max(len(x), len(y)) // 10
    assert group[0] == group[1] and group[2] != group[3]
    near = [group[2 * i] == group[2 * i + 1] for i, (x, y) in enumerate(pairs) if i > 1 and limit(x, y) >= 8]
    assert len(near) > 100 and np.mean(near) > 0.98


def edits_between(x, y):
    last = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        row = [i]
        for j, b in enumerate(y, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        last = row
    return last[-1]


def test_pairs_of_lines_are_cut_short_without_losing_a_link():
    draw, pairs = random.Random(3), [("same line", "same line"), ("", "x")]
    for _ in range(300):
        x = draw.choices("abé ç漢de", k=draw.randint(10, 90))
        y = [c if draw.random() > 0.09 else draw.choice(["", "z", "é漢"]) for c in x]
        pairs += [("".join(x), "".join(y)), ("".join(x), "".join(draw.sample(x, len(x))))]
    ids = pa.array(range(len(pairs)))
    batch = pa.RecordBatch.from_arrays([ids, ids, *(pa.array(side) for side in zip(*pairs))], ["a", "b", "x", "y"])
    left = [r for part in fuzzy_lines._comparable([batch]) for r in part.to_pylist()]
    alike = {i for i, (x, y) in enumerate(pairs) if edits_between(x, y) <= max(len(x), len(y)) // 10}
    assert {r["a"] for r in left if edits_between(r["x"], r["y"]) <= r["most"]} == alike and len(alike) > 50
    assert len(left) < len(pairs) * 3 / 4
    assert all(not r["x"] or not r["y"] or r["x"][0] != r["y"][0] for r in left)


def test_a_repeated_line_has_few_keys_and_has_them_once():
    text = prose(random.Random(5), 80)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([f"{text}\n{text}", text])], ["doc_id", "text"])
    keys = [len(r["keys"]) for part in fuzzy_lines._facts([batch]) for r in part.to_pylist()]
    assert keys == [fuzzy_lines.RUN_KEYS, 0, 0] and fuzzy_lines.RUN_KEYS <= 10


def test_language_scores_count_exactly_and_know_repeated_passages(spark):
    draw = random.Random(6)
    passage = prose(draw, 30, "p")
    texts = [f"{prose(draw, 60)} {passage}" for _ in range(300)] + [None, "", "Never seen"]
    rows = suffix_tree.language_scores(docs_of(spark, texts), "doc_id < 200").collect()
    tokens = {i: (t or "").lower().split() + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i in range(200) for w in tokens[i])
    n = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in words))
    assert len(rows) == 303 and all(r.score > r.base_score + 20 for r in rows if 200 <= r.doc_id < 300)


def test_language_scores_learn_a_rare_passage_of_a_large_corpus(spark, monkeypatch):
    draw = random.Random(9)
    passage = prose(draw, 30, "p")
    texts = [f"{prose(draw, 1000)} {passage if i < 10 else ''}" for i in range(150)] + [passage]
    score = lambda: {r.doc_id: (r.base_score, r.score) for r in suffix_tree.language_scores(docs_of(spark, texts), "doc_id < 150").collect()}
    found = score()
    assert found[150][1] > found[150][0] + 50
    monkeypatch.setattr(suffix_tree, "HEAD_RUNS", 20)
    monkeypatch.setattr(suffix_tree, "HEAD_WORDS", 20)
    assert {i: pytest.approx(x) for i, x in score().items()} == found


def test_runs_are_sent_in_a_row_for_each_range_and_counted_exactly():
    draw = random.Random(10)
    texts = [prose(draw, 400) for _ in range(40)]
    count = suffix_tree._followers(2, np.full(1 << 21, 2**64 - 1, np.uint64), parts=4)
    sent = [x for i in (0, 20) for x in count([pa.record_batch({"text": texts[i : i + 20], "training": [True] * 20})])]
    assert [x.num_rows for x in sent] == [4, 4]
    ranges = [suffix_tree._frequent(pa.Table.from_batches(sent).filter(pc.field("part") == i)) for i in range(4)]
    runs = Counter(x for t in texts for words in [[0, *t.split(), 1]] for x in zip(words, words[1:], strict=False))
    assert sorted(n for t in ranges for n in t["times"].to_pylist()) == sorted(n for n in runs.values() if n >= suffix_tree.LEAST)


def test_files_of_frames_that_are_gone_are_freed(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {x for x in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in x}
    before = files()
    durable(spark.range(1000).groupBy(F.col("id") % 7).count())
    made = files() - before
    assert made
    until = time.time() + 60
    while made & files() and time.time() < until:
        spark.range(1).count()  # Spark's threads hold on to the last job until the next one
        release(spark)
        time.sleep(0.2)
    assert not made & files()


def test_archives_round_trip(spark, work):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 9), (6, "u", "y" * 300_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{work}/streams", "2024-01-01T00:00:00Z")
    index = warc.normalise(spark, f"{work}/streams", f"{work}/records")
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    for page, _, html in pages:
        r, data = got[f"<urn:page:{page}>"], (html or "").encode()
        first = {3: 1, 4: 2}.get(page)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
    place = index.where("record_id = '<urn:page:6>'").first()
    with open(place.archive.removeprefix("file:"), "rb") as file:
        file.seek(place.position)
        assert zlib.decompress(file.read(place.length), 31).endswith(b"y\r\n\r\n")


def test_severity_grades_follow_the_words_and_stay_in_order(spark):
    draw = random.Random(7)
    # Made-up insults: grade 1 texts hold one mild word, grade 2 texts a strong one.
    grades = [draw.choice([0, 0, 0, 1, 2]) for _ in range(900)]
    texts = [f"{prose(draw, 40)} {['fine', 'mildslur', 'strongslur'][g]}, {prose(draw, 9)}" for g in grades]
    graded = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:600])] + [(1, None), (None, 2)], "doc_id long, grade int")
    docs = docs_of(spark, [*texts, None, ""])
    found = {r.doc_id: r.severity for r in toxicity.with_severity(docs, graded).select("doc_id", "severity").collect()}
    assert np.mean([round(found[i]) == grades[i] for i in range(600, 900)]) > 0.95
    assert found[900] == found[901] < 0.5
    assert toxicity.with_severity(docs, graded.limit(0)).where("severity <> 0").isEmpty()


def test_near_vectors_equal_a_full_comparison(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(700, 16))
    rows = np.concatenate([base, base[:40] + draw.normal(size=(40, 16)) * 0.02, base[:1] + draw.normal(size=(150, 16)) * 0.05, base[3:4], base[3:4]])
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(5000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.99 * links.sum()
    assert all(found[i].n_links <= links[i].sum() for i in range(len(rows)))
    assert all(found[i].component_id == 0 for i in np.flatnonzero(links[0]))
    assert all((found[5000 + i].n_links, found[5000 + i].component_id) == (0, 5000 + i) for i in range(6))


def test_a_crowd_of_near_vectors_is_counted_in_full(spark):
    draw = np.random.default_rng(9)
    crowds = [draw.normal(size=(1, 24)) + draw.normal(size=(n, 24)) * 0.2 for n in (4000, 1500)]
    rows = np.concatenate([*crowds, draw.normal(size=(500, 24))])
    rows[-1] = rows[0]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(frame).orderBy("vec_id").toPandas()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    counts = links.sum(axis=1) - 1
    assert counts.max() > 16 * near_vectors.CROWD and (found["n_links"] <= counts).all()
    assert found["n_links"].sum() >= 0.99 * counts.sum()
    reached = links[0]
    while (more := links[reached].any(axis=0)).sum() > reached.sum():
        reached = more
    assert (found["component_id"][reached] == 0).mean() > 0.999 and (found["component_id"][~reached] != 0).all()


def test_vectors_pass_a_graph_in_batches_and_it_holds_each_of_its_own_once():
    draw = np.random.default_rng(10)
    rows = draw.normal(size=(900, 16)).astype(np.float32)
    rows[450:650] = rows[:200] + draw.normal(size=(200, 16)) * 0.02
    lists = pa.array(rows.tolist(), pa.list_(pa.float32()))
    ids, ones = pa.array(np.arange(900)), pa.array(np.ones(900, np.int64))
    table = pa.table({"first": ids, "copies": ones, "embedding": lists, "size": ones, "shard": ones, "parts": ones})
    graphs = [near_vectors._build(table.slice(i, 450))["graph"][0].as_py() for i in (0, 450)]
    assert all(len(graph) < 450 * (4 * 16 + 6 * near_vectors.WIDTH + 16) + 2000 for graph in graphs)
    batches = []
    for graph in graphs:
        batches.append(pa.record_batch({"graph": pa.array([graph], pa.binary()), "first": pa.array([None], pa.int64()), "embedding": pa.array([None], lists.type)}))
        batches += [pa.record_batch({"graph": pa.nulls(300, pa.binary()), "first": ids[i : i + 300], "embedding": lists[i : i + 300]}) for i in (0, 300, 600)]
    found = pa.Table.from_batches(near_vectors._search(batches)).to_pandas().groupby("first")["links"].sum().reindex(range(900), fill_value=0)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 300


def test_vectors_of_any_magnitude_link_by_their_angle(spark):
    tilted, even = np.array([100.0, 1, 1, 1]), np.ones(4)
    rows = [tilted, 1e-200 * even, 1e200 * even, 1e-310 * even, 1e300 * tilted, np.array([0.0, 0, 1, -1])]
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(frame).collect()}
    assert found == {0: (1, 0), 1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 0), 5: (0, 5)}
    assert near_vectors.near_vectors(frame.limit(0)).collect() == []


def test_repetition_limit_is_met_by_the_smallest_exponent(spark):
    shares = spark.createDataFrame([(0.7,), (0.25,), (0.05,)], "share double")
    for repeats in (1.0, 1.5, 2.0, 5.0, 13.9):
        alpha = mixing.temperature(shares, repeats=repeats)
        assert (0.7 / 0.05) ** (1 - alpha) == pytest.approx(repeats)
    assert mixing.temperature(shares, repeats=14.1) == 0.0
    assert mixing.temperature(shares.limit(1), repeats=2.0) == 1.0
