"""Quality rules: an isolation forest over rule statistics decides which documents stay.

Every text is measured by a set of rules, such as its share of symbols,
repeated lines or repeated words.  Two fixed rules reject very short and highly
repetitive texts outright.  For the rest, an isolation forest cuts the space of
rule values at random; a document whose values are cut off after few cuts is
unlike the good labelled documents.  The labelled rows set how short a path may
be before a document is rejected.

Null or empty texts have zero counts and are rejected by the length rule.
Repeated rows are measured one by one.  Without labelled rows only the fixed
rules reject.  Other columns of the input are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendaudit.llm.text import TextBlock, blocks, mix, random_words, shingles, text_of

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
TREES = 100
TREE_ROWS = 256
DEPTH = 12
#: Good labelled rows that the trees are grown from, at most.
FIT_ROWS = 8192
#: A wrongly rejected good document costs as much as this many missed bad ones.
GOOD_COST = 10.0
SCORE_BINS = 2000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATIOS = ["symbol_share", "punctuation_share", "digit_share", "upper_share", "repeated_share",
          "dup_line_share", "echo_share", "single_share", "word_length", "length"]


def _flags(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in chars]] = True
    return out


_SYMBOLS = _flags("#*$%&|<>")
_PUNCTUATION = _flags("!\"'()+,-./:;=?@[\\]^_`{}~")
_DIGITS = _flags("0123456789")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The rule statistics of each text of an Arrow column."""
    parts = [_measure_block(TextBlock(column.slice(a, b - a))) for a, b in blocks(column)]
    return {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0) for name in COUNTS + RATIOS}


def _measure_block(block: TextBlock) -> dict[str, np.ndarray]:
    starts, ends, at = block.word_spans()
    words, text, n = block.hash_spans(starts, ends), text_of(at), np.diff(at)
    chars = block.counts(~block.blank & ((block.bytes & 0xC0) != 0x80))
    symbols = block.counts(_SYMBOLS[block.bytes])

    # Words inside windows that the text holds more than once.
    runs, run_at = shingles(words, at, WINDOW_WORDS)
    long = n >= WINDOW_WORDS
    keep = long[text_of(run_at)]
    run_text = text_of(run_at)[keep]
    first_word = (np.arange(len(runs)) - run_at[text_of(run_at)] + at[text_of(run_at)])[keep]
    own = mix(runs[keep] + random_words(len(block), 5)[run_text])
    _, back, times = np.unique(own, return_inverse=True, return_counts=True)
    repeated = first_word[times[back] > 1]
    covered = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW_WORDS, -1)
    n_repeat = np.bincount(text[np.cumsum(covered)[:len(words)] > 0], minlength=len(block))

    # Lines that hold a word and equal an earlier line of their text.
    line_start, line_end, line_text = block.line_spans()
    filled = block.counts(~block.blank, line_start, line_end) > 0
    line_start, line_end, line_text = line_start[filled], line_end[filled], line_text[filled]
    lines = mix(block.hash_spans(line_start, line_end) + random_words(len(block), 6)[line_text])
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_text, minlength=len(block))
    n_dup = n_lines - np.bincount(line_text[first], minlength=len(block))

    echo = np.zeros(len(words), bool)
    echo[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])

    def share(part, whole):
        return np.minimum(part / np.maximum(whole, 1), 1.0)

    return {
        "n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": n_dup, "n_repeat_words": n_repeat,
        "symbol_share": share(symbols, chars), "punctuation_share": share(block.counts(_PUNCTUATION[block.bytes]), chars),
        "digit_share": share(block.counts(_DIGITS[block.bytes]), chars),
        "upper_share": share(block.counts(_UPPER[block.bytes]), chars),
        "repeated_share": share(n_repeat, n), "dup_line_share": share(n_dup, n_lines),
        "echo_share": share(np.bincount(text[echo], minlength=len(block)), n),
        "single_share": share(np.bincount(text[ends - starts == 1], minlength=len(block)), n),
        "word_length": share(chars, 25 * n), "length": np.minimum(np.log10(n + 1) / 7, 1.0)}


def rule_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the rule counts (long) and the shares between 0 and 1 (double)."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{r} double" for r in RATIOS])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(found[c], pa.int64()) for c in COUNTS],
                 *[pa.array(found[r], pa.float64()) for r in RATIOS]], names=[key, *COUNTS, *RATIOS])

    return docs.select(key, text).mapInArrow(rows, schema)


class IsolationForest:
    """Random cuts of the unit cube; ``score`` is near 1 for points that few cuts set apart.

    Each tree takes a random part of the rows.  A cut falls anywhere in a
    cell, not only between the cell's rows, so values that no row has are set
    apart soon even where all rows agree.
    """

    def __init__(self, rows: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = (1 << (DEPTH + 1)) - 1
        self.feature = np.zeros((TREES, size), np.int16)
        self.cut = np.full((TREES, size), 2.0)
        self.path = np.zeros((TREES, size))
        for tree in range(TREES):
            part = rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)]
            self._grow(tree, 0, 0, part, np.zeros(rows.shape[1]), np.ones(rows.shape[1]), rng)
        self.usual = _mean_path(min(TREE_ROWS, len(rows))) or 1.0

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, low, high, rng) -> None:
        if depth == DEPTH or len(rows) <= 1:
            length = depth + _mean_path(len(rows))
            while depth < DEPTH:  # points at a leaf go on to its leftmost place on the last level
                node, depth = 2 * node + 1, depth + 1
            self.path[tree, node] = length
            return
        f = rng.integers(rows.shape[1])
        cut = rng.uniform(low[f], high[f])
        self.feature[tree, node], self.cut[tree, node] = f, cut
        right = rows[:, f] > cut
        for side, child in ((~right, 2 * node + 1), (right, 2 * node + 2)):
            a, b = low.copy(), high.copy()
            (b if child % 2 else a)[f] = cut
            self._grow(tree, child, depth + 1, rows[side], a, b, rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        total = np.zeros(len(points))
        each = np.arange(len(points))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(points), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (points[each, feature[node]] > cut[node])
            total += path[node]
        return 2.0 ** (-total / (TREES * self.usual))


def _mean_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def fit(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality") -> tuple[IsolationForest, float] | None:
    """Grow the forest on good labelled documents and set its threshold on all labelled ones.

    The trees see at most ``FIT_ROWS`` good rows, drawn by a hash of their key.
    The threshold is the one with the least cost over every labelled row that
    passes the fixed rules.  None when no good labelled row exists.
    """
    marks = (labels.where(F.col(quality).isNotNull() & F.col(key).isNotNull())
             .groupBy(key).agg(F.min(quality).alias("_good")))
    known = (statistics.join(marks, key)
             .where((F.col("n_words") >= MIN_WORDS)
                    & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * F.col("n_words")))
             .select(key, "_good", *RATIOS)).checkpoint()
    sample = known.where("_good > 0").orderBy(F.xxhash64(key), *RATIOS).limit(FIT_ROWS).select(*RATIOS).toPandas()
    if sample.empty:
        return None
    forest = IsolationForest(sample.to_numpy(float))
    scored = _with_score(known.select("_good", *RATIOS), forest)
    bins = (scored.groupBy(F.floor(F.col("_score") * SCORE_BINS).alias("bin"))
            .agg(F.sum((F.col("_good") > 0).cast("long")).alias("good"),
                 F.sum((F.col("_good") <= 0).cast("long")).alias("bad")).orderBy("bin").toPandas())
    good, bad = bins["good"].to_numpy(float), bins["bad"].to_numpy(float)
    # Rejecting from bin i on costs the good rows there and the bad rows below.
    cost = GOOD_COST * np.append(np.cumsum(good[::-1])[::-1], 0) + np.append(0, np.cumsum(bad))
    best = np.flatnonzero(cost == cost.min())[-1]
    edges = np.append(bins["bin"].to_numpy(float), SCORE_BINS + 1)
    below = edges[best - 1] + 1 if best else edges[best]
    return forest, float((below + edges[best]) / 2 / SCORE_BINS)


def _with_score(frame: DataFrame, forest: IsolationForest) -> DataFrame:
    shared = frame.sparkSession.sparkContext.broadcast(forest)
    names = frame.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.stack([batch.column(names.index(r)).to_numpy(zero_copy_only=False) for r in RATIOS], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(points))], names=[*names, "_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    return frame.mapInArrow(rows, fields + ", _score double")


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns ``key``, the rule counts, ``base_failed`` (by a fixed rule),
    ``kept`` and ``anomaly``, the forest's score (null without labelled rows).
    """
    statistics = rule_statistics(docs, key, text).checkpoint()
    model = fit(statistics, labels, key)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    if model is None:
        scored, passed = statistics.withColumn("_score", F.lit(None).cast("double")), F.lit(True)
    else:
        scored, passed = _with_score(statistics, model[0]), F.col("_score") < model[1]
    return scored.select(key, *COUNTS, failed.alias("base_failed"), (~failed & passed).alias("kept"), F.col("_score").alias("anomaly"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns unchanged."""
    statistics = rule_statistics(docs, key, text).checkpoint()
    model = fit(statistics, labels, key)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    position = docs.columns.index(text)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(position))
            kept = ~_base_failed(found)
            if shared.value is not None:
                forest, threshold = shared.value
                kept &= forest.score(np.stack([found[r] for r in RATIOS], 1)) < threshold
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(rows, docs.schema)
