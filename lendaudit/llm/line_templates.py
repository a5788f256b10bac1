"""Line dedup by a fixed-depth tree of line templates.

A line's path through the tree is its number of tokens, then its leading tokens,
then its template: the line with its variable fields generalised.  Tokens with
digits are always variable.  Besides, one stretch of tokens may vary: the rest
of the line is cut into ``STRETCHES`` parts, and for each part there is a
template that leaves that part open.  Two lines of one node with all their
differences in one part thus share a template, whatever order they come in.

A template that stands in at least ``min_docs`` documents is boilerplate, and its lines are
dropped.  So is a template of a whole line with ``LONG`` fixed tokens or more in two documents.  Near copies of one document count once, so what only they share
stays, for near-duplicate removal to judge.  They are told by sketches of their
shingles, each text being compared with the first and last of those that share a line with it.
A text that stands nearly whole in another one keeps its lines too, so that they do
not vanish from both.  Templates with fewer than ``MIN_TOKENS`` fixed tokens recur by chance, like rows of
numbers, and say nothing about their lines.

Null texts stay null and empty ones empty.  Repeated rows are copies like any others.
Other columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendaudit.llm.text import TextBlock, blocks, mix, shingles, text_of
from lendaudit.operators.graph import connected_components
from lendaudit.operators.skew import balanced_join

MIN_TOKENS = 4
LEADING = 2
STRETCHES = 2
MIN_DOCS = 5
#: Whole lines with this many fixed tokens cannot recur by chance, and are boilerplate from the second document on.
LONG = 20
#: Lines shorter than this have no room for an open stretch beside their leading tokens.
OPEN_FROM = 10
#: Near copies share 80 percent of their five-word shingles; sketches tell this to within a few percent.
SHINGLE_WORDS = 5
SKETCH = 256
ALIKE = 0.75
#: A text stands nearly whole in another one that has this share of its words in common lines.
WHOLE = 0.9

_U = np.uint64
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True


def line_paths(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line: its text and token count, its templates (one column each), and how many fixed tokens each has."""
    starts, ends, _ = block.word_spans()
    words = block.hash_spans(starts, ends)
    words[block.counts(_DIGITS[block.bytes], starts, ends) > 0] = _U(0)  # a variable field
    line_start, line_end, text = block.line_spans()
    at = np.searchsorted(starts, line_start)
    n = np.searchsorted(starts, line_end) - at
    line = np.repeat(np.arange(len(n)), n)
    # Lines hold all words, in order; place is a word's place in its line.
    place = np.arange(len(words)) - np.repeat(at, n)
    weight = mix(place.astype(_U) + _U(0x51ED27))
    # An open stretch leaves out its words, but never the leading ones.
    body = np.maximum(n - LEADING, 1)[line]
    stretch = np.where((place < LEADING) | (n[line] < OPEN_FROM), STRETCHES, np.maximum(place - LEADING, 0) * STRETCHES // body)
    sums = np.zeros((len(n), STRETCHES + 1), _U)
    np.add.at(sums, (line, stretch), (words | _U(1)) * weight ^ mix(words) * (weight | _U(1)))
    fixed = np.zeros(sums.shape, np.int64)
    np.add.at(fixed, (line, stretch), words != 0)
    fixed = np.column_stack([fixed.sum(1), *(fixed.sum(1) - fixed[:, i] for i in range(STRETCHES))])
    whole = sums.sum(1, dtype=_U)
    node = n.astype(_U)
    paths = np.empty((len(n), STRETCHES + 1), _U)
    paths[:, 0] = mix(whole + node)
    for i in range(STRETCHES):
        paths[:, i + 1] = np.where(n < OPEN_FROM, paths[:, 0], mix(whole - sums[:, i] + node * _U(0x9E3779B1) + _U(i + 1)))
    return text, n, paths, fixed


def line_templates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every template of every line: its text's hash, line number, words of line and text, and if it's the text's first.

    ``strong`` templates, of whole lines with many fixed tokens, need no more than two documents.
    """
    names = ["hash", "line", "n_words", "text_words", "template", "strong", "first"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                block = TextBlock(batch.column(1).slice(a, b - a))
                text, n, paths, fixed = line_paths(block)
                line = np.arange(len(text)) - np.searchsorted(text, text)
                total = np.bincount(text, n, minlength=len(block)).astype(np.int64)
                use = np.ones(paths.shape, bool)
                use[n < OPEN_FROM, 1:] = False
                use &= fixed >= MIN_TOKENS
                of, column = np.nonzero(use)
                path = paths[use]
                _, once = np.unique(mix(path + mix(text[of].astype(_U) + _U(1))), return_index=True)
                first = np.zeros(len(path), np.int32)
                first[once] = 1
                hashes = batch.column(0).slice(a, b - a).take(pa.array(text[of]))
                yield pa.RecordBatch.from_arrays(
                    [hashes, pa.array(line[of], pa.int32()), pa.array(n[of], pa.int32()), pa.array(total[text[of]]),
                     pa.array(path.view(np.int64)), pa.array((column == 0) & (fixed[use] >= LONG)), pa.array(first)], names=names)

    return (docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("hash"), text)
            .mapInArrow(rows, "hash long, line int, n_words int, text_words long, template long, strong boolean, first int"))


def sketches(column: pa.Array) -> np.ndarray:
    """Per text, the least shingle hash of each of ``SKETCH`` classes in 16 bits, or 0 for an empty class."""
    out = np.zeros((len(column), SKETCH), np.uint16)
    for a, b in blocks(column):
        values, at = shingles(*TextBlock(column.slice(a, b - a), lower=True).words(), SHINGLE_WORDS)
        place = (text_of(at) + a) * SKETCH + (values >> _U(56)).astype(np.int64)
        least = np.full(len(column) * SKETCH, ~_U(0)) if len(values) else np.zeros(0, _U)
        np.minimum.at(least, place, values & _U((1 << 56) - 1))
        found = np.unique(place)
        out.ravel()[found] = np.maximum(mix(least[found]) >> _U(48), _U(1))
    return out


def near_copies(docs: DataFrame, pairs: DataFrame, text: str) -> DataFrame:
    """Texts (``node``) that are near copies of others by the given ``pairs`` of hashes, and their ``component``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in sketches(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["hash", "sketch"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SKETCH) for i in (2, 3))
            same = ((a == b) & (a > 0)).sum(1) >= ALIKE * ((a > 0) | (b > 0)).sum(1)
            yield batch.filter(pa.array(same)).select(["hash", "other"])

    known = (docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("hash"), text).mapInArrow(sketch, "hash long, sketch binary")
             .groupBy("hash").agg(F.min("sketch").alias("sketch")).join(pairs.select("hash").distinct(), "hash", "left_semi").checkpoint())
    both = balanced_join(pairs.join(known, "hash"), known.select(F.col("hash").alias("other"), F.col("sketch").alias("others")), ["other"])
    links = both.select("hash", "other", "sketch", "others").mapInArrow(alike, "hash long, other long").checkpoint()
    return connected_components(links, "hash", "other")


def recurring_lines(docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """Per text that carries boilerplate: ``hash`` of the text and the sorted numbers of its ``lines`` to drop."""
    lines = line_templates(docs, text)
    enough = F.col("docs") >= F.when(F.col("strong"), 2).otherwise(min_docs)
    common = (lines.groupBy("template").agg(F.sum("first").alias("docs"), F.max("strong").alias("strong"), F.min("hash").alias("a"), F.max("hash").alias("b"))
              .where((F.col("a") < F.col("b")) & enough).select("template", "strong", "a", "b"))
    shared = (lines.select("hash", "line", F.col("n_words").alias("n"), F.col("text_words").alias("all"), "template")
              .join(common, "template").distinct().checkpoint())
    partners = shared.withColumn("other", F.explode(F.array("a", "b"))).where("other != hash")
    copies = near_copies(docs, partners.select("hash", "other").distinct(), text).withColumnRenamed("node", "hash")
    recurring = (shared.join(copies, "hash", "left").select("template", "strong", F.coalesce("component", "hash").alias("document")).distinct()
                 .groupBy("template").agg(F.count("document").alias("docs"), F.max("strong").alias("strong")).where(enough).select("template").checkpoint())
    whole = (partners.join(recurring, "template").select("hash", "other", "line", "n", "all").distinct()
             .groupBy("hash", "other").agg(F.sum("n").alias("n"), F.max("all").alias("all")).where(F.col("n") >= WHOLE * F.col("all")))
    return (shared.join(recurring, "template").join(whole, "hash", "left_anti")
            .groupBy("hash").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines whose templates recur across documents; all rows and columns stay."""
    drops = recurring_lines(docs, text, min_docs).select("hash", "lines")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("hash")).join(drops, "hash", "left")
    old = F.col("doc").getField(text)
    new = F.array_join(F.filter(F.split(old, "\n", -1), lambda _, i: ~F.array_contains(F.col("lines"), i)), "\n")
    return rows.select(*[F.when(F.col("lines").isNull(), old).otherwise(new).alias(c) if c == text
                         else F.col("doc").getField(c).alias(c) for c in docs.columns])
