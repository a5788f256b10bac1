"""Small document tables for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(n: int, seed: int, vocabulary: int = 5000) -> str:
    """``n`` invented words, with some upper case, commas and line ends."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = int(vocabulary * rng.random() ** 2)
        word = "".join("bdfgklmnprstvz"[(k >> s) % 14] + "aeiou"[(k >> s) % 5] for s in (0, 3, 7))
        out.append(word.capitalize() if rng.random() < 0.1 else word)
    parts = [w + rng.choice([" ", " ", " ", " ", ", ", " ", " ", ".\n"]) for w in out]
    return "".join(parts).strip()


ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "é à ü   x", "a a a a a a a a a a a a", "\n\n", "0", "\x0b\x0c\x1c\x85",
             "Z" * 5000, words(4000, 99), "<|endoftext|> it's we'll    end ", "a\x00b a"]


def table(spark, texts, first_id: int = 1):
    """A documents table with one row per text and ids from ``first_id``."""
    rows = [(first_id + i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
