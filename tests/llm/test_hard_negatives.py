"""Hard negatives against a full comparison, on small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lendaudit.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def compare_all(rows, anchors, positives=5, negatives=10, least=30, most=90):
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in usable if i in anchors):
        label, vector = usable[a]
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and usable[i][0] == label][:positives]:
            hard = [i for i in order if usable[i][0] != label and least * scores[p] <= 100 * scores[i] <= most * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, anchors, **parameters):
    table = hard_negatives.to_integers(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id").isin(*anchors), **parameters).collect())


def test_equals_a_full_comparison_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 12))
    # Coarse values, so that many scores are equal.
    rows = [(int(i), [round(float(x), 1) for x in (centres[i % 4] + rng.normal(size=12)) / 6], int(rng.integers(3)), "") for i in range(600)]
    anchors = list(range(0, 600, 25))
    want = compare_all(rows, anchors)
    assert len(want) > 500
    assert mined(spark, rows, anchors) == want
    assert mined(spark, rows, anchors, positives=2, negatives=3, least_percent=50, most_percent=70) == compare_all(rows, anchors, 2, 3, 50, 70)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0], 0, "x"), (3, [0.5, 9.0], 1, None), (4, [0.5], 1, None),
            (5, None, 1, ""), (6, [None, 1.0], 1, ""), (7, [float("nan"), 1.0], 1, ""), (8, [float("inf"), 1.0], 1, ""),
            (9, [0.6, 0.0], None, ""), (None, [0.6, 0.0], 1, ""), (10, [], 1, ""), (11, [0.0, 0.0], 2, "")]
    assert mined(spark, rows, [1, 11]) == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 4, 65536, 32768)]
    assert mined(spark, rows, [12345]) == []
    assert mined(spark, [], [1]) == []


def test_rows_can_be_counted_without_reading_their_columns(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (2, [1.0, 0.0], 0, ""), (3, [0.5, 9.0], 1, "")]
    table = hard_negatives.to_integers(spark.createDataFrame(rows, SCHEMA))
    assert hard_negatives.mine(table, F.col("vec_id") == 1).count() == 1


def test_stops_before_the_end_of_the_lists():
    vectors = np.array([[float(i), 0.0] for i in range(100_000)])
    lists = hard_negatives.SortedLists(np.arange(100_000), vectors)
    lists.vectors = vectors[-1000:]  # only the last rows can be scored: reading on would fail
    lists.rows = np.where(lists.rows >= 99_000, lists.rows - 99_000, 10**9)
    lists.ids, skip = np.arange(100_000), np.zeros(100_000, bool)
    (ids, scores), = lists.best(np.array([2.0, 0.0]), np.array([[-np.inf, np.inf]]), 3, skip)
    assert scores.tolist() == [199998.0, 199996.0, 199994.0] and len(ids) == 3
