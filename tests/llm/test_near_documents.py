"""Near-duplicate documents against all pairs of plain Python shingle sets."""

import random
import re

from tillsight.llm.near_documents import near_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = WORDS.findall(lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def made_rows():
    """Texts made up for the test: chains of edited copies, exact copies, and odd ones."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n\t ", "one", "ONE", "one two three four", "one two three four five", "Éa b c d e f", "éa b c d e f"]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.randint(5, 300))
        for _ in range(draw.randint(1, 8)):
            texts.append(draw.choice([" ", "\n", "  "]).join(words))
            if draw.random() < 0.8:
                words = words[:]
                for _ in range(1 + len(words) // draw.choice([30, 60, 200])):
                    words[draw.randrange(len(words))] = draw.choice(vocabulary)
    texts += [texts[20]] * 40 + ["long " * 50_000 + "tail", "x" * 700_000]
    draw.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_equals_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, 1, "k", 0) for i, t in rows], "doc_id long, text string, a int, key string, component int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_documents(docs).collect()}
    assert found == brute_force(rows)


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_documents(empty).collect() == []
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")]
    found = near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, None, False), (1, 1, True), (1, 1, True)]
