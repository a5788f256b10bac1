"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from lendaudit.llm import near_duplicates as nd
from tests.llm.cases import ODD_TEXTS, table, words


def brute_force(texts, size, percent):
    """Smallest reachable id per text (ids from 1), and set sizes."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", (t or "").translate(lower))
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) + 1 for i in range(len(texts))], [len(s) for s in sets]


def edited(text, edits, seed):
    rng = random.Random(seed)
    w = text.split(" ")
    for _ in range(edits):
        i = rng.randrange(len(w))
        w[i:i + 1] = rng.choice([[], [f"new{rng.random()}"], [w[i], f"more{rng.random()}"]])
    return " ".join(w)


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    base = [words(30 + 11 * i % 170, i) for i in range(60)]
    texts = ODD_TEXTS + base + [edited(base[i % 60], i % 9, i) for i in range(240)]
    big = words(150, 4000)
    texts += [edited(big, i % 12, 1000 + i) for i in range(260)] + [big.upper()] * 30
    # Copies of copies, which are far from the group's centre but near to each other.
    far = [edited(big, 14, 2000 + i) for i in range(12)]
    texts += [edited(f, 1 + i % 2, 3000 + i) for i, f in enumerate(far * 4)]
    texts += [f"{big} {words(60 + i, 5000 + i)}" for i in range(50)]
    docs = table(spark, texts).withColumnRenamed("lang", "id").withColumnRenamed("source", "n")
    roots, sizes = brute_force(texts, size, percent)
    got = nd.near_duplicates(docs, shingle_words=size, percent=percent).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == sizes
    assert [r.component_id for r in got] == roots
    assert [r.kept for r in got] == [r.doc_id == r.component_id for r in got]
    left = nd.drop_near_duplicates(docs, shingle_words=size, percent=percent)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(roots)


def test_odd_tables(spark):
    assert nd.near_duplicates(table(spark, [])).count() == 0
    text = words(40, 1)
    rows = [(None, text), (5, text), (5, text), (7, text), (None, "alone")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, False), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_copies_are_dropped_by_row(spark):
    text, other = words(40, 1), words(40, 2)
    rows = [(3, text), (5, text), (5, other), (None, other), (None, other), (7, None), (7, None), (8, ""), (None, "alone")]
    docs = spark.createDataFrame(rows, "row long, text string").coalesce(1)
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([rows[0], rows[2], *rows[5:]], key=repr)
