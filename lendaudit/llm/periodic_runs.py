"""Finds stretches of text that repeat themselves, such as a phrase said ten times in a row.

A run is a stretch of consecutive words with a period: words that far apart
are equal, the period is the smallest such distance, the stretch holds at
least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words, and no neighbouring word
would extend it.

Runs are found on a grammar of the text rather than on the text itself.
Re-Pair replaces the most frequent pair of neighbouring symbols by a new
symbol, again and again, so equal passages become equal symbols.  Every run
crosses the middle of some symbol that holds all of it.  The runs across a
symbol's middle are worked out once, at the symbol's first place, and then
carried over to all its other places.  Pieces that a longer symbol completes
are merged into it.

Texts are cut into words at ASCII blanks; a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendaudit.llm.text import TextBlock, blocks, mix, random_words

MIN_PERIODS = 4
MIN_WORDS = 6

#: Pairs are replaced by frequency until a pass shortens the texts by less than this share.
_LEAST_GAIN = 0.01
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_ARROW_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_LEFT, _RIGHT, _BASE = random_words(3, 4711) | np.uint64(1)


class _Words:
    """A word sequence in which any two stretches are compared in a few steps."""

    def __init__(self, words: np.ndarray):
        self.pairs = np.append(_pair(words), np.uint64(0))
        steps = np.full(len(words) + 1, _BASE)
        steps[0] = 1
        self.powers = np.multiply.accumulate(steps)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:-1], out=self.sums[1:])

    def agree(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (``step`` 1) or before it (-1) equal those ``period`` further on, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        scale = self.powers[period]
        while (low < high).any():
            middle = (low + high + 1) >> 1
            here = self.sums[at + step * middle] - self.sums[at]
            there = self.sums[at + period + step * middle] - self.sums[at + period]
            same = here * scale == there
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _pair(symbols: np.ndarray) -> np.ndarray:
    """One value for each symbol and its right neighbour; equal pairs have equal values."""
    return mix(symbols[:-1] * _LEFT + symbols[1:] * _RIGHT)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 3: the owners 0, 0, 1, 1, 1 and the numbers 1, 2, 1, 2, 3."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(1, len(owner) + 1) - (np.cumsum(counts) - counts)[owner]


def _crossing(words: _Words, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the middles of the symbols that span ``low`` to ``high``: symbol, start, end and period.

    A run of four periods has two of them on one side of the middle, so the
    two words there recur one period further out.
    """
    found = []
    for side in (1, -1):
        room = (high - middle if side == 1 else middle - low) // 2
        symbol, period = _spread(np.minimum(room, (high - low) // MIN_PERIODS))
        near = (middle if side == 1 else middle - 2)[symbol]
        hit = words.pairs[near] == words.pairs[near + side * period]
        symbol, period = symbol[hit], period[hit]
        at = middle[symbol] if side == 1 else middle[symbol] - period
        start = at - words.agree(at, period, at - low[symbol], -1)
        end = at + period + words.agree(at, period, high[symbol] - at - period, 1)
        long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append((symbol[long], start[long], end[long], period[long]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _most_frequent(pairs: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Where to replace a pair: it recurs, and neither neighbour that shares a symbol with it is more frequent.

    Of overlapping equal pairs, as in a a a a, every second one is taken.
    """
    bits = np.uint64(64 - max(len(pairs) * 4, 2).bit_length())
    bins = (pairs >> bits).astype(np.int64)
    bins[~joined] = 0
    counts = np.bincount(bins)
    counts[0] = 0
    times = counts[bins]
    rank = np.where(times > 1, (times.astype(np.uint64) << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF)), np.uint64(0))
    best = rank > 0
    best[1:] &= rank[1:] >= rank[:-1]
    best[:-1] &= rank[:-1] >= rank[1:]
    place = np.arange(len(rank))
    fresh = np.ones(len(rank), bool)
    fresh[1:] = rank[1:] != rank[:-1]
    best &= (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0
    return np.flatnonzero(best)


def find_runs(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in a block of texts, in order of start, then period.

    ``words`` holds the hashed words of all texts in a row, ``at`` where each text begins (one more at the end).
    """
    runs: list[tuple[np.ndarray, ...]] = []
    compared = _Words(words)
    starts = np.append(np.arange(len(words)), len(words))  # of the symbols, each of one word at first
    symbols = words
    last = np.zeros(len(words), bool)  # whether a symbol ends its text
    last[at[1:][np.diff(at) > 0] - 1] = True
    frequent = True
    while not last.all():
        pairs = _pair(symbols)
        if frequent:
            chosen = _most_frequent(pairs, ~last[:-1])
            frequent = len(chosen) > _LEAST_GAIN * len(symbols)
        if not frequent:  # few pairs recur by now: join the symbols of each text two by two
            heads = np.flatnonzero(np.append(True, last[:-1]))
            place = np.arange(len(symbols)) - np.repeat(heads, np.diff(np.append(heads, len(symbols))))
            chosen = np.flatnonzero((place % 2 == 0) & ~last)
        low, middle, high = starts[chosen], starts[chosen + 1], starts[chosen + 2]
        long = high - low >= MIN_WORDS
        if long.any():
            low, middle, high = low[long], middle[long], high[long]
            _, first, rule = np.unique(pairs[chosen[long]], return_index=True, return_inverse=True)
            symbol, start, end, period = _crossing(compared, low[first], middle[first], high[first])
            if len(symbol):
                order = np.argsort(rule, kind="stable")
                times = np.bincount(rule)
                run, nth = _spread(times[symbol])
                place = low[order[(np.cumsum(times) - times)[symbol[run]] + nth - 1]] - low[first][symbol[run]]
                runs.append((start[run] + place, end[run] + place, period[run]))
        symbols = symbols.copy()
        symbols[chosen] = pairs[chosen]
        last[chosen] = last[chosen + 1]
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols, last, starts = symbols[stay], last[stay], starts[np.append(stay, True)]
    if not runs:
        return (np.zeros(0, np.int64),) * 3
    return _maximal(*(np.concatenate(parts) for parts in zip(*runs)))


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop pieces that lie within a longer run of their period, and multiples of a run's smallest period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (end.max() + 1) + end
    longer = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])
    start, end, period = start[longer], end[longer], period[longer]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _without_repeats(block: TextBlock, first: np.ndarray, last: np.ndarray, at: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    words = np.flatnonzero(keep)
    text = np.searchsorted(at, words, "right") - 1
    edges = np.zeros(len(block.bytes) + 2, np.int8)
    edges[first[words]] += 1
    edges[last[words]] -= 1
    held = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    gaps = last[words[:-1]][text[1:] == text[:-1]]  # the blank after each kept word but a text's last
    held[gaps] = True
    data = block.bytes.copy()
    data[gaps] = 0x20
    offsets = np.concatenate([[0], np.cumsum(held, dtype=np.int64)])[block.offsets]
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data[held[:-1]])).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for begin, stop in blocks(texts):
            block = TextBlock(texts.slice(begin, stop - begin))
            first, last, at = block.word_spans()
            start, end, period = find_runs(block.hash_spans(first, last), at)
            change = np.zeros(len(first) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            keep = np.cumsum(change[:-1]) == 0
            of = np.searchsorted(at, start, "right") - 1
            entries = pa.StructArray.from_arrays([pa.array(start - at[of]), pa.array(end - start), pa.array(period)],
                                                 fields=list(_ARROW_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(begin, stop - begin), pa.array(np.diff(at)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(block) + 1)), pa.int32()), entries),
                 _without_repeats(block, first, last, at, keep)],
                names=["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row's runs and its text with each run cut down to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from
    0, ``length`` and ``period`` in words, in order of start, then period) and
    ``collapsed``: the kept words, joined by single spaces.  A word goes if any
    run holds it after that run's first period.

    There is one result per row, also for repeated rows and null ids.  A null,
    empty or blank text has no words, no runs and an empty ``collapsed``.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search, _SCHEMA)


def summarize(found: DataFrame) -> DataFrame:
    """Each text's number of runs, its strongest run, and digests by which texts can be compared.

    The strongest run has the most periods; of equals, the first.  A text
    without runs has null there.  ``runs_sha256`` covers one line
    ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda top, run: F.when(run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"_best.{name}").alias(name) for name in ("start", "length", "period")],
        F.floor(F.lit(1000) * F.col("_best.length") / F.col("_best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
