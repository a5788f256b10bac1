"""Estimates that avoid shuffling a whole table: distinct counts and heavy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_borrowers_per_lender(loans: DataFrame) -> DataFrame:
    """Per lender: its loans, and its distinct borrowers.

    The loans are first counted per (lender, borrower) pair, so a lender with
    a large share of all loans is spread over its borrowers, and the second
    count reads one row per pair.  That is exact for every lender.
    """
    pairs = loans.groupBy("lender_company_id", "borrower_company_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("lender_company_id").agg(
        F.sum("n").alias("loans"), F.count("borrower_company_id").alias("borrowers"))


def approx_heavy_loans(txns: DataFrame, share: float = 0.01, rsd: float = 0.01) -> DataFrame:
    """Loans carrying at least ``share`` of the distinct ledger rows, with their row counts.

    The total ``N`` of distinct ``txn_id`` comes from one HyperLogLog sketch.
    Raw per-loan row counts (combined map-side) overcount only by exact
    copies, so every heavy loan has a raw count of at least ``share * N``;
    the loans passing a lower bar of ``share / 2`` are at most ``2 / share``
    keys, a bounded table that is broadcast to cut the ledger down to them,
    and their distinct rows are then counted exactly.
    """
    n_est = txns.agg(F.approx_count_distinct("txn_id", rsd)).scalar()
    raw = txns.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_raw"))
    candidates = raw.filter(F.col("_raw") >= n_est * F.lit(share / 2)).select("loan_id")
    rows = txns.select("loan_id", "txn_id").join(F.broadcast(candidates), "loan_id", "left_semi")
    exact = rows.distinct().groupBy("loan_id").agg(F.count(F.lit(1)).alias("est_rows"))
    # Between the two bars: 0.75 * share keeps every loan at or above share
    # and none below share / 2, with room for the sketch's error on N.
    return exact.filter(F.col("est_rows") >= n_est * F.lit(0.75 * share)).select(
        "loan_id", F.col("est_rows").cast("bigint").alias("est_rows"))
