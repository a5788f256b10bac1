"""Benchmark decontamination: find passages of benchmark items in documents by SimHash windows.

Texts are cut into windows a good deal shorter than the items.  A window's fingerprint
has one bit for each majority among its words' hash bits.  Fingerprints are
split into three blocks; two fingerprints that differ in at most five bits
differ in at most one bit of some block, so looking up each block with every
single bit flipped finds all items within that radius.  The words around each hit are then
compared with the item exactly, as weighted sets of five-word shingles.

A changed word can flip more bits than the radius allows.  But a passage that is similar enough has
few changes, and so an unchanged stretch between them, of a length that follows from the item's.
Windows are short enough to fall into that stretch: they start every few words of a document, and items hold a
fingerprint for every place at which a window can start.

Items of fewer than ``MIN_ITEM_WORDS`` words have at most three shingles.  One change leaves them less
similar than asked for, so they are looked up whole.
Null and empty texts match nothing.  Repeated rows are judged one by one; other columns are never read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lendaudit.llm.text import TextBlock, blocks, shingles

MIN_ITEM_WORDS = 8
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 5
#: Items compared in one pass over the documents; more items take more passes.
PASS_ITEMS = 20_000

_BLOCKS = ((0, 22), (22, 21), (43, 21))
_STEP = 8192
_U = np.uint64


def clean_stretch(words: int) -> int:
    """Words in a row that stay unchanged in any passage similar enough to an item of this many words.

    At a similarity of 0.8, a ninth of the shingles may be lost at the item's edges, or one changed, added
    or missing word may stand in every 40 shingles.
    """
    shingle_count = words - SHINGLE_WORDS + 1
    changes = shingle_count // 40
    return min(words - shingle_count // 9, (words - changes) // (changes + 1))


def window_size(words: int) -> tuple[int, int]:
    """Size of the windows for an item of this many words, and the step between them; sizes grow by about a third."""
    size = 6
    while (longer := size * 4 // 3) + longer // 4 - 1 <= clean_stretch(words):
        size = longer
    return size, size // 4


def fingerprints(words: np.ndarray, size: int, starts: np.ndarray, sums: np.ndarray | None = None, base: int = 0) -> np.ndarray:
    """SimHash of the ``size`` words from each start on."""
    if sums is None:
        sums = _bit_sums(words)
    ones = sums[starts - base + size] - sums[starts - base]
    return np.packbits(2 * ones > size, axis=1).view(_U).ravel()


def _bit_sums(words: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(words) + 1, 64), np.int16)
    np.cumsum(bits, axis=0, dtype=np.int16, out=sums[1:])
    return sums


class Lookup:
    """Hashes of word runs, with the item and the place in it that each stands for."""

    def __init__(self, value: np.ndarray, item: np.ndarray, place: np.ndarray):
        order = np.argsort(value, kind="stable")
        self.value, self.item, self.place = value[order], item[order], place[order]

    @cached_property
    def some(self) -> np.ndarray:
        out = np.zeros(1 << 24, bool)
        out[self.value >> _U(40)] = True
        return out

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every match, as a place in ``values`` and one in this table."""
        hit = np.flatnonzero(self.some[values >> _U(40)])
        left, right = np.searchsorted(self.value, values[hit]), np.searchsorted(self.value, values[hit], "right")
        times = right - left
        return np.repeat(hit, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - left, times)


class BenchmarkIndex:
    """Fingerprints of one pass of benchmark items and their exact shingle weights."""

    def __init__(self, ids: list, texts: list[str]):
        block = TextBlock(pa.array(texts, pa.string()), lower=True)
        words, at = block.words()
        self.ids, self.windows = [], {}
        self.shingles: list[Counter] = []
        self.lengths: list[int] = []
        short: dict[int, list] = {}
        for i, item in enumerate(ids):
            own = words[at[i]:at[i + 1]]
            if len(own) < MIN_ITEM_WORDS:
                if len(own):
                    short.setdefault(len(own), []).append((item, _runs(own, len(own))[0]))
                continue
            number = len(self.ids)
            self.ids.append(item)
            self.lengths.append(len(own))
            self.shingles.append(_count(own))
            size, step = window_size(len(own))
            starts = np.arange(len(own) - size + 1)
            self.windows.setdefault((size, step), []).append((number, starts, fingerprints(own, size, starts)))
        known = Counter(s for c in self.shingles for s in c)
        self.weight = {s: float(np.log1p(len(self.ids) / n)) for s, n in known.items()}
        self.most = float(np.log1p(max(len(self.ids), 1)))
        self.total = np.array([self._weigh(c) for c in self.shingles])
        self.short = {}
        for size, found in short.items():
            self.short[size] = Lookup(np.array([v for _, v in found], _U), len(self.ids) + np.arange(len(found)), np.zeros(len(found), np.int64))
            self.ids += [item for item, _ in found]

    @cached_property
    def tables(self) -> list:
        """Per window size: for each block, all values within one flipped bit, with the fingerprints they stand for."""
        out = []
        for (size, step), found in sorted(self.windows.items()):
            item = np.concatenate([np.full(len(s), n) for n, s, _ in found])
            place = np.concatenate([s for _, s, _ in found])
            prints = np.concatenate([p for _, _, p in found])
            parts = []
            for low, width in _BLOCKS:
                value = (prints >> _U(low)) & _U((1 << width) - 1)
                near = np.concatenate([value[None], value[None] ^ (_U(1) << np.arange(width, dtype=_U))[:, None]])
                near, which = near.ravel(), np.tile(np.arange(len(prints)), width + 1)
                order = np.argsort(near, kind="stable")
                near, which = near[order].astype(np.int64), which[order]
                some = np.zeros(1 << width, bool)
                some[near] = True
                parts.append((some, near, which))
            out.append((size, step, item, place, prints, parts))
        return out

    def find(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text number, item number, first word, similarity) of every passage that is similar enough."""
        seen = set()
        yield from self._phrases(words, at)
        longest = max((t[0] for t in self.tables), default=0)
        for base in range(0, len(words), _STEP):
            sums = _bit_sums(words[base:base + _STEP + longest])
            for size, step, item, place, prints, parts in self.tables:
                starts = np.arange(base + -base % step, min(base + _STEP, len(words) - size + 1), step)
                text = np.searchsorted(at, starts, "right") - 1
                inside = starts + size <= at[text + 1]
                starts, text = starts[inside], text[inside]
                if not len(starts):
                    continue
                own = fingerprints(words, size, starts, sums, base)
                for (low, width), (some, near, which) in zip(_BLOCKS, parts):
                    value = ((own >> _U(low)) & _U((1 << width) - 1)).astype(np.int64)
                    hit = np.flatnonzero(some[value])
                    left, right = np.searchsorted(near, value[hit]), np.searchsorted(near, value[hit], "right")
                    times = right - left
                    row = np.repeat(hit, times)
                    other = which[np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(left, times)]
                    close = np.bitwise_count(own[row] ^ prints[other]) <= RADIUS
                    for r, o in zip(row[close].tolist(), other[close].tolist()):
                        key = (int(text[r]), int(item[o]), int(starts[r] - place[o]))
                        if key not in seen:
                            seen.add(key)
                            yield from self._compared(words, at, key)

    def _compared(self, words: np.ndarray, at: np.ndarray, key: tuple[int, int, int]) -> Iterator[tuple[int, int, int, float]]:
        """The passage of a text, an item and the place where the item would start, if it is similar enough."""
        first = max(key[2], at[key[0]])
        like = self.similarity(words[first:min(key[2] + self.lengths[key[1]], at[key[0] + 1])], key[1])
        if like >= MIN_SIMILARITY:
            yield key[0], key[1], int(first - at[key[0]]), like

    def _phrases(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Short items, each at its first place in a text."""
        for size, known in self.short.items():
            values, offsets = shingles(words, at, size)
            run, entry = known.find(values)
            text = np.searchsorted(offsets, run, "right") - 1
            _, first = np.unique(text * len(self.ids) + known.item[entry], return_index=True)
            for i in first.tolist():
                yield int(text[i]), int(known.item[entry[i]]), int(run[i] - offsets[text[i]]), 1.0

    def similarity(self, words: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of shingle counts; shingles that few items share weigh more."""
        a, b = _count(words), self.shingles[item]
        return self._weigh(a & b) / max(self._weigh(a | b), 1e-12)

    def _weigh(self, found: Counter) -> float:
        return sum(n * self.weight.get(s, self.most) for s, n in found.items())


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return shingles(words, np.array([0, len(words)]), size)[0]


def _count(words: np.ndarray) -> Counter:
    return Counter(_runs(words, SHINGLE_WORDS).tolist())


def indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[BenchmarkIndex]:
    """The benchmark as indexes of about ``PASS_ITEMS`` items, so that none outgrows a task's memory."""
    items = benchmark.where(F.col(text).isNotNull()).select(item, text)
    passes = -(-items.count() // PASS_ITEMS)
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64(item, text), F.lit(passes)) == part).collect()
        if rows:
            yield BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows])


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, ``item``, first_word and similarity."""
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType
    names = [key, item, "first_word", "similarity"]
    schema = f"`{key}` {kind}, `{item}` {item_kind.simpleString()}, first_word long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark, item):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in blocks(batch.column(1)):
                    words, at = TextBlock(batch.column(1).slice(a, b - a), lower=True).words()
                    best: dict = {}
                    for t, i, first, like in shared.value.find(words, at):
                        best[t, i] = max(best.get((t, i), (0.0, 0)), (like, -first))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([a + t for t, _ in best], pa.int64())),
                         pa.array([shared.value.ids[i] for _, i in best]).cast(to_arrow_type(item_kind)),
                         pa.array([-f for _, f in best.values()], pa.int64()),
                         pa.array([s for s, _ in best.values()], pa.float64())], names=names)

        found = found.unionByName(docs.select(key, text).mapInArrow(rows, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their columns unchanged."""
    position = docs.columns.index(text)
    for index in indexes(benchmark, item):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for a, b in blocks(batch.column(position)):
                    words, at = TextBlock(batch.column(position).slice(a, b - a), lower=True).words()
                    clean[[a + t for t, *_ in shared.value.find(words, at)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(rows, docs.schema)
    return docs
