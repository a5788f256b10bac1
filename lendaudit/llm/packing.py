"""Best-fit packing of documents into training sequences, certified by lower bounds.

Documents are encoded, ended with id 0, and only those longer than a sequence
are cut.  The pieces are dealt to groups, and each group fills sequences best
fit decreasing.  Dual feasible functions bound from below how many sequences a
group needs.  A group that meets its bound gives up only its emptiest sequence;
one that doesn't gives up all that aren't full.  What the groups give up is
dealt anew and packed again, until one group holds all of it or the count no
longer falls.

A null or empty text is a single end id.  Repeated rows are packed one by one.
An empty table gives no rows.  Other columns of the input are never read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendaudit.llm.tokens import tokenizer_of

SEQUENCE = 2048
#: Pieces that one task packs at a time.
GROUP_PIECES = 20_000
END = b"\0\0\0\0"


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Encode every document and cut the long ones: one row per piece, with the checksum of its ids."""
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "piece", "start", "length", "ids_crc32"]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_of(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, piece, start, size, crc = [], [], [], [], []
                for i, ids in enumerate(coder.encode(part.column(1).to_pylist())):
                    ids += END
                    for n, begin in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[begin:begin + 4 * length]
                        row.append(i), piece.append(n), start.append(begin // 4), size.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     *[pa.array(x, pa.int64()) for x in (start, size, crc)]], names=names)

    return docs.select(key, text).mapInArrow(rows, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def least_bins(sizes: np.ndarray, room: int) -> int:
    """A lower bound on the bins of ``room`` that ``sizes`` need, by two families of dual feasible functions."""
    if not len(sizes):
        return 0
    value, times = np.unique(sizes, return_counts=True)
    best = -(-int(sizes.sum()) // room)
    # Sizes over room - cut fill a bin alone among those not below the cut.
    for cut in value[value <= room // 2]:
        worth = np.where(value > room - cut, room, np.where(value < cut, 0, value))
        best = max(best, -(-int((worth * times).sum()) // room))
    # Round each size down to steps of which k fill a bin.
    for k in range(1, 21):
        whole = (k + 1) * value % room == 0
        worth = np.where(whole, k * value, (k + 1) * value // room * room)  # in units of 1 / k
        best = max(best, -(-int((worth * times).sum()) // (k * room)))
    return best


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes`` best fit decreasing: each one's bin and place in it, and the room left in each bin."""
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    left: list[int] = []
    by_left: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0  # bit r is set if a bin with r left exists
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = some >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            own = by_left[free].pop()
            if not by_left[free]:
                some ^= 1 << free
        else:
            free, own = room, len(left)
            left.append(room)
        bins[i], places[i] = own, room - free
        left[own] = free - size
        if left[own]:
            by_left[left[own]].append(own)
            some |= 1 << left[own]
    return bins, places, np.array(left, np.int64)


def _pack_group(table: pa.Table, length: int, last: bool) -> pa.Table:
    sizes = table.column("length").to_numpy()
    bins, places, left = best_fit(sizes, length)
    again = np.zeros(len(left), bool)
    if not last and len(left):
        if len(left) > least_bins(sizes, length):
            again = left > 0
        else:
            again[left.argmax()] = left.max() > 0
    first = table.column("_deal").to_numpy()[0]
    out = table.set_column(table.column_names.index("sequence_id"), "sequence_id", pa.array(first * (1 << 24) + bins))
    out = out.set_column(out.column_names.index("offset"), "offset", pa.array(places))
    return out.set_column(out.column_names.index("_again"), "_again", pa.array(again[bins]))


def _packer(length: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda table: _pack_group(table, length, last)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece of every document: ``key``, piece, start, length, ids_crc32, sequence_id, offset."""
    cut = pieces(docs, tokenizer, key, text, length).checkpoint()
    names = cut.columns + ["sequence_id", "offset"]
    # Rows of the stored table keep their number, so a repeated task deals them alike.
    rows = cut.withColumn("_row", F.monotonically_increasing_id())
    full = rows.where(F.col("length") == length).select(
        *cut.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = rows.where(F.col("length") < length).select(
        "*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("_again"))
    count, used, done, dealt = rest.count(), None, full, 0
    while count:
        groups = -(-count // group_pieces)
        last = groups == 1
        base = dealt
        dealt += groups
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + ", _deal long"
        packed = (rest.withColumn("_deal", F.pmod(F.xxhash64("_row", F.lit(base)), F.lit(groups)) + F.lit(base))
                  .groupBy("_deal").applyInArrow(_packer(length, last), fields).drop("_deal").checkpoint())
        now = packed.agg(F.countDistinct("sequence_id")).first()[0]
        if used is not None and now >= used:  # no gain: the sequences stay as they were
            return done.unionByName(rest.select(*names))
        done = done.unionByName(packed.where("not _again").select(*names))
        rest = packed.where("_again")
        found = rest.agg(F.count(F.lit(1)), F.countDistinct("sequence_id")).first()
        count, used = found[0], found[1]
    return done
