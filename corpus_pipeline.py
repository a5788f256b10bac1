"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet below the session's shared folder and
hands the written table to the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.llm import decontamination, line_templates, near_duplicates, packing, quality
from lendaudit.llm.tokens import read_tokenizer
from lendaudit.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove boilerplate lines; ``n_chars``, where present, follows the new text."""
    out = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left and pack it into sequences."""
    return packing.pack(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
