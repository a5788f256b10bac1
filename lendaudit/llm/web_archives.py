"""Web archives (WARC files) of pages, in which every record can be read on its own.

``write_archives`` stores pages as WARC records, one gzip stream per file.
That is how Spark's text writer and many crawl exports compress, but a record
can then only be reached by inflating everything before it.  ``normalize``
inflates such a file once, writes every record as a gzip member of its own,
and stores an index of where each member lies.  ``read_records`` uses the
index to read any choice of records.

The index is a Parquet table.  It names only files of tasks that finished, so
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.operators.skew import SALTS, balanced_join

#: Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
#: A new archive file begins once one holds this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records of one such stretch of an archive are read by one task.
READ_BYTES = 64 << 20
#: Text goes back to Spark in batches of about this many bytes.
BATCH_BYTES = 8 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, offset long, length long, record_id string, record_type string, target_uri string"
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload string")


def _file(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path)))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_id_of(urn: str) -> Column:
    """The page id in a record id that ``to_records`` has made; null if it has none."""
    return F.regexp_extract(urn, "^<urn:x-page:(-?[0-9]+)>$", 1).try_cast("long")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines, without those that are null, and the blank line after them."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields],
                    F.lit("\r\n"))


def to_records(pages: DataFrame, captured: str) -> DataFrame:
    """One WARC record per page as text, in the column ``record``.

    Of pages with equal content of at least ``LEAST_REVISIT_BYTES`` bytes, the
    one with the smallest id is stored as a response; the others are revisits
    that refer to it.  ``captured`` is the capture time, such as
    ``2026-07-01T00:00:00Z``.

    A null ``html`` is an empty page.  A page without an id never counts as
    the smallest, unless no equal page has one; then all are responses.  So
    are rows that repeat the response's id.  A null ``url`` leaves the address
    out; blanks and control characters in one are written as ``%20``.  Columns
    other than ``page_id``, ``url`` and ``html`` are not read.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"))
    large = F.col("size") >= LEAST_REVISIT_BYTES
    # Small payloads get keys of their own, so that a very common one stays spread out.
    rows = rows.withColumn("same", F.when(large, F.col("digest")).otherwise(F.xxhash64("page_id", "url").cast("string")))
    repeated = (rows.filter(large).groupBy("same").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").checkpoint())
    # At most one content per task can hold more than a task's share of all pages.
    share = max(pages.count() / int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    common = repeated.filter(F.col("copies") > share).select("same", F.ceil(F.col("copies") / share).cast("int").alias(SALTS))
    rows = balanced_join(rows, repeated.select("same", "first"), ["same"], how="left", spread=F.xxhash64("page_id", "url"),
                         hot=pages.sparkSession.createDataFrame(common.collect(), common.schema))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")),
                                                       ("Content-Length", F.col("size").cast("string"))))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn(F.col("page_id"))),
        ("WARC-Date", F.lit(captured)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Refers-To", F.when(revisit, _urn(F.col("first")))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")))
    return rows.select(F.concat(F.lit("WARC/1.1\r\n"), header, http, body, F.lit("\r\n\r\n")).alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``record`` texts to new archive files below ``path``, each a single gzip stream."""
    # Spark ends every row with the separator, which is the last line end of a record.
    records.select(F.expr("left(record, length(record) - 2)").alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n").text(path)


def _header(stream) -> dict[str, str] | None:
    """The next record's header fields by lower-case name, or None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {"": line.decode().strip()}
    for line in iter(stream.readline, b"\r\n"):
        if not line:
            raise EOFError("the archive ends within a header")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _member(fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    names = {"warc": "WARC", "id": "ID", "uri": "URI"}
    lines = [fields[""], *(f"{'-'.join(names.get(p, p.capitalize()) for p in name.split('-'))}: {value}"
                           for name, value in fields.items() if name)]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def _rewrite(target: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column("path").to_pylist():
            yield from _rewrite_file(source, target)


def _rewrite_file(source: str, target: str) -> Iterator[pa.RecordBatch]:
    system, path = _file(source)
    store, folder = _file(target)
    with gzip.open(system.open_input_stream(path, compression=None, buffer_size=1 << 20)) as stream:
        fields = _header(stream)
        while fields is not None:
            name, offset, entries = f"{uuid4().hex}.warc.gz", 0, []  # a new name for each attempt
            with store.open_output_stream(f"{folder}/{name}", compression=None, buffer_size=1 << 20) as out:
                while fields is not None and offset < ARCHIVE_BYTES:
                    size = int(fields["content-length"])
                    block = stream.read(size)
                    if len(block) < size:
                        raise EOFError(f"{source} ends within a record")
                    member = _member(fields, block)
                    out.write(member)
                    entries.append((name, offset, len(member), fields.get("warc-record-id"), fields.get("warc-type"),
                                    fields.get("warc-target-uri")))
                    offset += len(member)
                    fields = _header(stream)
            yield _batch(entries, _INDEX)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.int64() if kind == "long" else pa.string()) for values, kind in zip(zip(*rows), types)], names=names)


def normalize(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives below ``source`` so that every record is a gzip member, and return their index.

    Every source file is inflated once, from start to end, in one task that
    holds a single record at a time.  The new files go to ``target/archives``,
    the index to ``target/index``: ``file``, ``offset`` and ``length`` of each
    member, and the record's id, type and address.  Archives whose records are
    members already are rewritten just the same.  A file that ends within a
    record fails the job.
    """
    files = spark.read.format("binaryFile").load(source).filter("length > 0").select("path").checkpoint()
    store, folder = _file(f"{target}/archives")
    store.create_dir(folder)
    (files.repartition(max(files.count(), 1), "path").mapInArrow(partial(_rewrite, f"{target}/archives"), _INDEX)
     .write.parquet(f"{target}/index"))
    return spark.read.parquet(f"{target}/index")


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, path = _file(folder)
    name, archive, rows, held = None, None, [], 0
    for batch in batches:
        for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
            if file != name:
                name, archive = file, store.open_input_file(f"{path}/{file}")
            record = gzip.decompress(archive.read_at(length, offset))
            head, _, block = record.partition(b"\r\n\r\n")
            fields = {key.lower(): value for key, _, value in (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n"))}
            http, _, payload = block[:-4].partition(b"\r\n\r\n")
            sizes = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
            kind = fields.get("warc-type")
            rows.append((fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                         fields.get("warc-payload-digest"), int(sizes[1]) if sizes else None,
                         None if kind == "revisit" else payload.decode("utf-8", "replace")))
            held += len(record)
            if held >= BATCH_BYTES:
                yield _batch(rows, _RECORD)
                rows, held = [], 0
    if rows:
        yield _batch(rows, _RECORD)


def read_records(spark: SparkSession, target: str, index: DataFrame | None = None) -> DataFrame:
    """The records of normalized archives: all of them, or those that ``index`` lists.

    ``index`` is any choice of rows of the index that ``normalize`` returns.
    ``payload`` is the page's content, null for a revisit; ``payload_bytes``
    and ``payload_digest`` are those of the full content in either case.
    """
    chosen = index if index is not None else spark.read.parquet(f"{target}/index")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The index is small beside the records, so the number of tasks is given rather than left to its size.
    return (chosen.select("file", "offset", "length").repartition(tasks, "file", F.floor(F.col("offset") / READ_BYTES))
            .sortWithinPartitions("file", "offset").mapInArrow(partial(_read, f"{target}/archives"), _RECORD))


def page_records(records: DataFrame) -> DataFrame:
    """Per stored page: its id, size, digest, whether it was stored in full, and else the page that it repeats.

    A response's size and digest are taken from the content that was read.
    """
    stored = F.col("payload").isNotNull()
    return records.select(
        page_id_of("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page_id_of("refers_to").alias("refers_to"))
