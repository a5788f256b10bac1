"""Web archives: pages survive the way through files, and every record can be read on its own."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from lendaudit.llm import web_archives

LONG = "<p>ärger</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, record string")


def archived(spark, rows, folder):
    records = web_archives.to_records(pages(spark, rows), "2026-01-02T03:04:05Z")
    web_archives.write_archives(records, f"{folder}/streams")
    return web_archives.normalize(spark, f"{folder}/streams", folder)


def test_round_trip(spark, scratch_dir):
    rows = [(5, "http://a.example/x y\r\nZ: 1", LONG, "r"), (3, None, LONG, None), (9, "http://b.example/", LONG, ""),
            (1, "http://c.example/", None, ""), (2, "http://c.example/", "", ""), (4, "", "short", ""), (6, "", "short", ""),
            (7, "", "z" * 99, ""), (8, "", "z" * 99, ""), (10, "", "z" * 100, ""), (11, "", "z" * 100, ""), (11, "", "z" * 100, ""),
            (-12, "u", "\x00\n" * 300_000, ""), (None, "u", LONG, ""), (None, "v", "only here " * 20, "")]
    archived(spark, rows, scratch_dir)
    got = web_archives.page_records(web_archives.read_records(spark, scratch_dir)).collect()
    first = {LONG: 3, "z" * 100: 10}
    want = []
    for page, _, html, _ in rows:
        data, refers = (html or "").encode(), first.get(html)
        refers = None if refers == page else refers
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_each_record_is_a_member_of_its_own(spark, scratch_dir):
    index = archived(spark, [(i, f"http://a.example/{i}", f"page {i}", "") for i in range(50)], scratch_dir)
    for entry in index.collect():
        with open(os.path.join(scratch_dir, "archives", entry.file), "rb") as archive:
            archive.seek(entry.offset)
            record = gzip.decompress(archive.read(entry.length))
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert f"WARC-Target-URI: {entry.target_uri}\r\n".encode() in record
        assert record.endswith(f"page {entry.target_uri.rsplit('/')[-1]}\r\n\r\n".encode())
    chosen = web_archives.read_records(spark, scratch_dir, index.filter("target_uri like '%/7'")).collect()
    assert [r.payload for r in chosen] == ["page 7"]
    # The result is an archive like any other: it can be normalized again.
    again = web_archives.normalize(spark, f"{scratch_dir}/archives", f"{scratch_dir}/again")
    assert again.select("record_id", "length").exceptAll(index.select("record_id", "length")).count() == 0


def test_large_archives_are_split(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 1000)
    rows = [(i, "u", os.urandom(200).hex(), "") for i in range(30)]
    stream = b"".join(r.record.encode() for r in web_archives.to_records(pages(spark, rows), "2026-01-02T03:04:05Z").collect())
    os.makedirs(f"{scratch_dir}/in")
    with gzip.open(f"{scratch_dir}/in/crawl.warc.gz", "wb") as out:
        out.write(stream)
    entries = [row for batch in web_archives._rewrite_file(f"file:{scratch_dir}/in/crawl.warc.gz", scratch_dir) for row in batch.to_pylist()]
    assert len(entries) == 30 and len({e["file"] for e in entries}) > 5


def test_no_pages_and_cut_files(spark, scratch_dir):
    index = archived(spark, [], scratch_dir)
    assert index.count() == 0 and web_archives.read_records(spark, scratch_dir).count() == 0
    os.makedirs(f"{scratch_dir}/cut")
    with gzip.open(f"{scratch_dir}/cut/a.warc.gz", "wb") as out:  # a deliberately incomplete record
        out.write(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nhalf")
    with pytest.raises(Exception, match="ends within a record"):
        web_archives.normalize(spark, f"{scratch_dir}/cut", f"{scratch_dir}/never")
