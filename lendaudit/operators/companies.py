"""Merging companies that were registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAN_PARTIES = ["lender_company_id", "borrower_company_id", "intermediary_company_id"]
LEDGER_PARTIES = ["from_company_id", "to_company_id"]


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """``company_id, kept_company_id`` of each company that repeats the name of one with a smaller id.

    Names are compared trimmed and without case; blank ones match nothing.
    """
    named = companies.select("company_id", F.lower(F.trim("name")).alias("_name")).filter("_name <> ''").distinct()
    kept = named.groupBy("_name").agg(F.min("company_id").alias("kept_company_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return named.join(kept, "_name").filter("company_id <> kept_company_id").select("company_id", "kept_company_id")


def replace_companies(rows: DataFrame, columns: list[str], merged: DataFrame) -> DataFrame:
    """Replace removed ids in ``columns`` by the kept ones; all other values stay.

    Each column is one left join with the removed companies.  They are few
    beside the rows: adaptive execution broadcasts them where they fit, and
    splits the rows of a large company where they don't.
    """
    names = rows.columns
    for column in columns:
        new = merged.select(F.col("company_id").alias(column), F.col("kept_company_id").alias("_kept"))
        rows = rows.join(new, column, "left").withColumn(column, F.coalesce("_kept", column)).drop("_kept")
    return rows.select(*names)


def _mentions(rows: DataFrame, key: str, columns: list[str], merged: DataFrame, name: str) -> DataFrame:
    """How many different ``key`` values name each removed company in one of ``columns``."""
    ids = rows.select(key, F.explode(F.array_distinct(F.array(*columns))).alias("company_id"))
    return (ids.join(merged, "company_id", "left_semi").distinct().groupBy("company_id").agg(F.count(F.lit(1)).alias(name)))


def merge_report(merged: DataFrame, loans: DataFrame, txns: DataFrame) -> DataFrame:
    """Per removed company: its replacement, and how many loans and ledger transactions named it."""
    return (merged.join(_mentions(loans, "loan_id", LOAN_PARTIES, merged, "loans"), "company_id", "left")
            .join(_mentions(txns, "txn_id", LEDGER_PARTIES, merged, "ledger_rows"), "company_id", "left")
            .select("company_id", "kept_company_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loans", "ledger_rows")]))
