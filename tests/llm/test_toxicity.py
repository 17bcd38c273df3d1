"""Toxicity grades on made-up texts: invented words stand for insults."""

from __future__ import annotations

import random

import numpy as np

from tillsight.llm import toxicity
from tillsight.llm.words import hashes_of

WORDS = ["bread", "oven", "rye", "salt", "crust", "butter", "flour", "yeast"]


def texts_of(n: int) -> list[tuple[int, str]]:
    draw = random.Random(3)
    grades = [draw.choice([0, 0, 1]) for _ in range(n)]
    return [(g, " ".join([*draw.choices(WORDS, k=5), "slurrish" if g else "kind"])) for g in grades]


def features_of(text: str) -> set[int]:
    """Words and beginnings of words, one by one."""
    def number(word: str) -> int:
        data = np.frombuffer(word.encode(), np.uint8)
        return int(hashes_of(data, np.array([0]), np.array([len(data)]))[0])

    return {number(w) for w in text.split()} | {number(w[:n]) ^ n for w in text.split() for n in toxicity.STEM_BYTES if len(w) > n}


def test_telling_features_equal_a_plain_count(spark):
    rows = texts_of(300)
    grades, held = np.array([g for g, _ in rows]), [features_of(t) for _, t in rows]
    expected = []
    for feature in set().union(*held):
        has = np.array([feature in h for h in held])
        spread = has.sum() * grades.var() * (1 - has.mean())
        if has.sum() >= toxicity.LEAST_DOCUMENTS and abs(grades[has].sum() - has.sum() * grades.mean()) >= toxicity.LEAST_Z * max(spread, 1e-12) ** 0.5:
            expected.append(feature)
    frame = spark.createDataFrame(rows, "grade int, text string").repartition(5)
    assert toxicity.telling_features(frame).tolist() == sorted(expected) and len(expected) > 1


def test_long_repeated_and_missing_texts_get_a_severity(spark):
    rows = [(i, text, 9.0) for i, (_, text) in enumerate(texts_of(300))]
    long = " ".join(WORDS * 40_000)
    rows += [(900, f"{long} Slurrish! {long}", 0.0), (901, long, 0.0), (902, "slurrish", 0.0), (902, "slurrish", 0.0), (903, None, 0.0), (904, "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, severity double")
    graded = spark.createDataFrame([(i, g) for i, (g, _) in enumerate(texts_of(300))], "doc_id long, grade int")
    found = toxicity.with_severity(docs, graded)
    assert found.columns == docs.columns
    severity = {}
    for r in found.collect():
        severity.setdefault(r.doc_id, []).append(r.severity)
    assert severity[900][0] > 0.5 > severity[901][0] and severity[902][0] == severity[902][1] > 0.5 and severity[903] == severity[904]
    assert toxicity.with_severity(docs.limit(0), graded).isEmpty()
