"""The corpus operators applied to a folder of corpus tables, each with its production parameters.

Every function takes a session and the folder that holds ``documents.parquet``
and the tables beside it, and works on all rows and whole texts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendaudit.llm import (
    codes, decontamination, licenses, line_templates, near_duplicates, packing, personal_data, quality, sharding,
    web_archives,
)
from lendaudit.llm.tokens import read_tokenizer
from lendaudit.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it stays."""
    return quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every known license that a document declares."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with its shard of 64."""
    return sharding.place(_table(spark, folder, "documents"), ["doc_id"], [f"shard-{i:02d}" for i in range(64)])


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files in shared storage, and read back where each document lies."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid4().hex}"
    codes.write(_table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"), path)
    return codes.read_documents(spark, path)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as web archives, make every record addressable, and read back what each page became."""
    path = f"{checkpoint_root(spark)}/web-archives-{uuid4().hex}"
    web_archives.write_archives(web_archives.to_records(_table(spark, folder, "pages"), "2026-07-01T00:00:00Z"), f"{path}/streams")
    web_archives.normalize(spark, f"{path}/streams", path)
    return web_archives.page_records(web_archives.read_records(spark, path))
