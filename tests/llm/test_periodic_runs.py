"""Periodic runs against a search over every period, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

from lendaudit.llm import periodic_runs
from tests.llm.cases import ODD_TEXTS, table


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying each period at each place."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    smallest.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating_text(rng: random.Random) -> str:
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.choice([0, 3, 9, 40, 150]))]
    for _ in range(rng.randint(0, 3)):
        phrase = [rng.choice("abcxyz") for _ in range(rng.randint(1, 11))]
        place = rng.randint(0, len(words))
        words[place:place] = (phrase * rng.randint(2, 9))[:-rng.randint(1, len(phrase))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_a_search_over_every_period(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(repeating_text(rng) for _ in range(400)), "la " * 3000, ("one two three " * 9 + "four ") * 8]
    found = periodic_runs.find_periodic_runs(table(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found}
    assert got == {1 + i: expected(text) for i, text in enumerate(texts)}
    assert sum(len(runs) for _, runs, _ in got.values()) > 300


def test_summary_names_the_strongest_run_and_digests_all(spark):
    texts = ["x " * 6 + "y " + "a b " * 5 + "c", "no runs here", None, "p q " * 6 + "z " + "k " * 6]
    found = {r.doc_id: r for r in periodic_runs.summarize(periodic_runs.find_periodic_runs(table(spark, texts))).collect()}
    for i, text in enumerate(texts, 1):
        _, runs, collapsed = expected(text)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(found[i])[1:5] == (len(runs), *best)
        assert found[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert found[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert found[i].collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_repeated_rows_null_ids_and_other_columns(spark):
    rows = [(None, "a " * 7, 1), (4, "a " * 7, 2), (4, "a " * 7, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    assert sorted((str(r.doc_id), len(r.runs)) for r in periodic_runs.find_periodic_runs(docs).collect()) == [
        ("4", 1), ("4", 1), ("None", 1)]
    assert periodic_runs.summarize(periodic_runs.find_periodic_runs(docs.limit(0))).count() == 0
