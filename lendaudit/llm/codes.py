"""Token files of directly addressable codes: any token can be read without decoding a block.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that go on, and so forth.  A
bitmap per level marks the ids that go on, and a directory of running counts
turns a mark's place into the chunk's place on the next level, so token ``i`` is
found in a few steps.

Files are Parquet tables with one row per segment of whole documents, written
in ascending order of the document key, so storage and commits are Spark's.  A
null or empty text is a single end id.  Documents with a null key come first;
rows with equal keys are in order of their text.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendaudit.llm.tokens import tokenizer_of

#: A segment is closed when it holds this many ids.
SEGMENT_IDS = 1 << 20
END = b"\0\0\0\0"
_DIRECTORY = 64  # bytes of bitmap between two directory entries


def encode(ids: np.ndarray) -> bytes:
    """The codes of ids below 2**32: a level count, then each level's length, chunks, bitmap and directory."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        marks = np.append(marks, np.zeros(-len(marks) % _DIRECTORY, np.uint8))
        ones = np.bitwise_count(marks).reshape(-1, _DIRECTORY).sum(1, dtype=np.uint64)
        directory = np.concatenate([[0], np.cumsum(ones)]).astype("<u8")
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + marks.tobytes() + directory.tobytes())
        if not more.any():
            return struct.pack("<B", len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class Codes:
    """Reads encoded ids in place."""

    def __init__(self, data: bytes):
        self.levels, at = [], 1
        for _ in range(data[0]):
            n = struct.unpack_from("<Q", data, at)[0]
            at += 8
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            size = -(-n // 8)
            size += -size % _DIRECTORY
            marks = np.frombuffer(data, np.uint8, size, at)
            at += size
            directory = np.frombuffer(data, "<u8", size // _DIRECTORY + 1, at)
            at += directory.nbytes
            self.levels.append((chunks, marks, directory))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(marks: np.ndarray, directory: np.ndarray, i: int) -> int:
        """How many marks stand before place ``i``."""
        block, byte = i // 8 // _DIRECTORY, i // 8
        ones = int(directory[block]) + int(np.bitwise_count(marks[block * _DIRECTORY:byte]).sum())
        return ones + (int(marks[byte]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else ones

    def __getitem__(self, i: int) -> int:
        """Token ``i``, read from one place per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, marks, directory) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not marks[i // 8] >> i % 8 & 1:
                break
            i = self._rank(marks, directory, i)
        return value

    def read(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end``, touching only their part of each level."""
        out = np.zeros(end - start, np.uint32)
        where = np.arange(end - start)
        for level, (chunks, marks, directory) in enumerate(self.levels):
            out[where] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(marks[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start].astype(bool)
            if not more.any():
                break
            start = self._rank(marks, directory, start)
            where, end = where[more], start + int(more.sum())
        return out


def write(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text",
          segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every document, end it with id 0 and write all ids in order of ``key`` to a new folder."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = tokenizer_of(shared.value), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([sum(lengths)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays(keys_of())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([encode(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())],
                names=["part", "start", "n_ids", "keys", "lengths", "codes"])

        def keys_of() -> list[pa.Array]:
            return [column.slice(i, 1) for column, i in keys]

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                few = batch.slice(at, 1000)
                for i, own in enumerate(coder.encode(few.column(1).to_pylist())):
                    keys.append((few.column(0), i))
                    ids.append(own + END)
                    held += len(ids[-1]) // 4
                    if held >= segment_ids:
                        yield segment()
                        start, keys, ids, held = start + held, [], [], 0
        if ids:
            yield segment()

    ordered = docs.select(key, text).repartitionByRange(F.col(key).asc_nulls_first()).sortWithinPartitions(
        F.col(key).asc_nulls_first(), F.col(text).asc_nulls_first())
    (ordered.mapInArrow(rows, f"part int, start long, n_ids long, keys array<{kind}>, lengths array<long>, codes binary")
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the files: ``key``, start (ids before it), n_tokens and the ids' checksum."""
    segments = spark.read.parquet(path)
    kind = segments.schema["keys"].dataType.elementType.simpleString()
    # One row per file part, so a single ordered window and a broadcast suit them.
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
             .select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_before")))
    placed = segments.join(F.broadcast(parts), "part").select(
        (F.col("start") + F.col("_before")).alias("start"), "keys", "lengths", "codes")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = np.asarray(batch.column(2)[i].values, np.int64)
                codes, ends = Codes(batch.column(3)[i].as_py()), np.cumsum(lengths)
                starts = ends - lengths
                crc = [zlib.crc32(codes.read(a, b).astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(starts + batch.column(0)[i].as_py()), pa.array(lengths),
                     pa.array(crc, pa.int64())], names=[key, "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(rows, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long")
