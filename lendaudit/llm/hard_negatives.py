"""Mines hard negatives: rows of another label that are close to an anchor, but not too close.

An anchor is compared with the rows most like it of its own label, its
positives.  A negative is hard for a positive if its score lies in a given
range of percentages of the positive's score.  Scores are inner products of
integer vectors, so they are exact and ties are real.

The best rows are found with Fagin's threshold algorithm.  A block of rows
keeps one sorted list per dimension.  An anchor reads each list from the end
that its sign prefers and scores the rows it meets there.  The values reached
in the lists bound the score of every row not met yet; once that bound lies
below the worst of the wanted rows, the rest of the block can't matter.
Blocks are searched separately, and their few best rows are then ranked together.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors that one task compares at a time.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 4096
#: Rows read from each list before the bound is first looked at; doubled each time.
FIRST_DEPTH = 32

_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class SortedLists:
    """Rows of a block with one list of row numbers per dimension, in ascending order of the value there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(np.ascontiguousarray(vectors.T), self.rows, 1)

    def best(self, anchor: np.ndarray, ranges: np.ndarray, count: int, skip: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores (both ends included), the ids and scores of its ``count`` best rows.

        Higher scores come first, ties by smaller id.  Rows marked in ``skip`` take no part.
        """
        n, up, down = len(self.ids), anchor > 0, anchor < 0
        met, pending = np.zeros(0, np.int64), ~skip
        scores, depth, step = np.zeros(0), 0, FIRST_DEPTH
        while depth < n and pending.any():
            to = min(n, depth + step)
            if up.any() or down.any():
                fresh = np.zeros(n, bool)
                fresh[self.rows[up, n - to:n - depth]] = True
                fresh[self.rows[down, depth:to]] = True
                fresh = np.flatnonzero(fresh & pending)
            else:  # every row scores 0
                fresh = np.flatnonzero(pending)
            pending[fresh] = False
            met, scores = np.append(met, fresh), np.append(scores, self.vectors[fresh] @ anchor)
            bound = anchor[up] @ self.values[up, n - to] + anchor[down] @ self.values[down, to - 1]
            if bound < ranges[:, 1].min() and all(bound < _worst(scores, low, high, count) for low, high in ranges):
                break
            depth, step = to, step * 2
        out = []
        for low, high in ranges:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            top = inside[np.lexsort((self.ids[met[inside]], -scores[inside]))[:count]]
            out.append((self.ids[met[top]], scores[top]))
        return out


def _worst(scores: np.ndarray, low: float, high: float, count: int) -> float:
    """The score that a further row must reach to be among the ``count`` best in a range."""
    inside = scores[(scores >= low) & (scores <= high)]
    return low if len(inside) < count else np.partition(inside, len(inside) - count)[len(inside) - count]


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _table(parts: list[tuple], schema: str = _FOUND) -> pa.Table:
    columns = [np.concatenate([np.zeros(0), *(part[i] for part in parts)]).astype(np.int64) for i in range(5)]
    return pa.table([pa.array(c) for c in columns], names=[field.split()[0] for field in schema.split(", ")])


def _search(rows: pa.Table, anchors: pa.Table, count: int, least: int, most: int) -> pa.Table:
    """The best rows of one block for some anchors: positives, or negatives for anchors that have positives."""
    if not rows.num_rows or not anchors.num_rows:
        return _table([])
    both = rows.column("vector"), anchors.column("anchor_vector")
    width = max(c.combine_chunks().value_lengths().to_numpy().max() for c in both)
    vectors, wanted = (_vectors(c, width) for c in both)
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    anchor_ids, anchor_labels = anchors.column("anchor_vec_id").to_numpy(), anchors.column("anchor_label").to_numpy()
    positives = anchors.column("anchor_positives").to_pylist() if "anchor_positives" in anchors.column_names else None
    parts = []
    if positives is None:
        for label in np.unique(anchor_labels):
            own = labels == label
            lists = SortedLists(ids[own], vectors[own])
            for i in np.flatnonzero(anchor_labels == label):
                (found, scores), = lists.best(wanted[i], np.array([[-np.inf, np.inf]]), count, lists.ids == anchor_ids[i])
                same = np.full(len(found), anchor_ids[i])
                parts.append((same, found, scores, found, scores))
        return _table(parts)
    lists = SortedLists(ids, vectors)
    for i, listed in enumerate(positives):
        # Whole numbers n with least * p <= 100 * n <= most * p.
        ranges = [(p["id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100) for p in listed]
        ranges = [r for r in ranges if r[2] <= r[3]]
        if not ranges:
            continue
        best = lists.best(wanted[i], np.array([r[2:] for r in ranges], float), count, labels == anchor_labels[i])
        for (positive, score, _, _), (found, scores) in zip(ranges, best):
            parts.append(tuple(np.full(len(found), v) for v in (anchor_ids[i], positive, score)) + (found, scores))
    return _table(parts)


def _against_all(rows: DataFrame, anchors: DataFrame, blocks: int, chunks: int, count: int,
                 least: int = 0, most: int = 0) -> DataFrame:
    """Compare all anchors with all rows, block by block, and keep each block's best."""
    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = rows.withColumn("_block", part(blocks)).withColumn("_chunk", numbers(chunks))
    # Anchors are rows too; without names of their own, Spark would confuse the two sides' columns.
    right = (anchors.select(part(chunks).alias("_part"), *[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])
             .withColumn("_piece", numbers(blocks)))
    search = partial(_search, count=count, least=least, most=most)
    return left.groupBy("_block", "_chunk").cogroup(right.groupBy("_piece", "_part")).applyInArrow(
        lambda a, b: search(a, b), _FOUND)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def to_integers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component being ``floor(scale * x)``.

    Rows with a null label, vector or id, or with a component that is null or not
    finite, are left out.  Rows that share an id count as one, the smallest by
    label and vector.  Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_row"))
    return one.select("vec_id", "_row.label", F.transform(
        "_row.embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double")).alias("vector"))


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``rows`` are those of ``to_integers``.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  For each of
    them, the ``negatives`` best rows of other labels are returned whose score
    lies between the two percentages of the positive's score, both included.
    Ties go to the smaller id.  A positive with a negative score has none, as
    its range is empty.

    Vectors of different lengths are compared over the dimensions they share.
    Scores are exact up to 2**53.  An empty table, or one without anchors, gives no rows.
    """
    rows = rows.checkpoint()
    anchors = rows.filter(is_anchor)
    blocks, chunks = (max(-(-t.count() // size), 1) for t, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    near = _ranked(_against_all(rows, anchors, blocks, chunks, positives), ["anchor_id"], positives)
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    anchors = anchors.join(listed, "vec_id").checkpoint()
    found = _against_all(rows, anchors, blocks, chunks, negatives, least_percent, most_percent)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
