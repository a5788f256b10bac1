"""The ledger as the operators read it: one row per transaction id.

The raw ledger may hold exact copies of a row (same ``txn_id``) and ENUM text
in other case or with spaces.  Every total and rule counts a transaction once
and compares its type in canonical form, so they all start here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import canon
from lendaudit.sources.schemas import LOAN_TRANSACTIONS, LOANS

LEDGER_COLUMNS = [f.name for f in LOAN_TRANSACTIONS.fields]

# Reference SQL: the ledger once per transaction id with canonical type text.
DISTINCT_LEDGER_SQL = """(SELECT DISTINCT txn_id, loan_id, txn_date, upper(trim(txn_type)) AS txn_type,
    from_company_id, to_company_id, amount, external_ref, notes, created_at FROM loan_transactions)"""

CONFORM_TRANSACTIONS_SQL = f"SELECT * FROM {DISTINCT_LEDGER_SQL}"

CONFORM_LOANS_SQL = """SELECT DISTINCT loan_id, lender_company_id, borrower_company_id, intermediary_company_id,
    principal_amount, interest_rate_annual, start_date, term_months,
    coalesce(upper(trim(status)), 'ACTIVE') AS status, external_ref FROM loans"""
LOAN_COLUMNS = [f.name for f in LOANS.fields]


def distinct_ledger(txns: DataFrame, where: Column | None = None,
                    types: list[str] | None = None, by: list[str] | None = None,
                    tasks: int | None = None) -> DataFrame:
    """One row per ``txn_id`` with ``txn_type`` trimmed and upper-cased.

    Rows sharing a ``txn_id`` are exact copies, so keeping any one is exact,
    and a filter gives the same rows before or after the de-duplication.
    ``where`` (on the ledger's columns) and ``types`` (canonical type names)
    are therefore applied first, where they reach the Parquet scan and shrink
    the shuffle.  The de-duplication shuffles on ``txn_id``, which spreads
    evenly even when one loan holds a large share of the rows; later
    aggregations by loan then combine map-side before their own, much
    smaller, shuffle.

    Where a grouping by loan and day follows, ``by`` may name its columns:
    the rows are then spread over ``tasks`` tasks by these, and the grouping
    needs no shuffle of its own.
    """
    rows = txns.withColumn("txn_type", canon("txn_type"))
    if where is not None:
        rows = rows.filter(where)
    if types is not None:
        rows = rows.filter(F.col("txn_type").isin(*types))
    if by is not None:
        return rows.repartition(tasks, *by).dropDuplicates([*by, "txn_id"])
    return rows.dropDuplicates(["txn_id"])


def conform_transactions(txns: DataFrame) -> DataFrame:
    """The raw ledger in its declared types, one row per transaction id.

    Only ``txn_type`` is rewritten (trimmed, upper-cased; unknown values are
    kept in that form).  References and notes keep their case, spacing and
    length, and ``created_at`` keeps its instant.
    """
    return distinct_ledger(txns).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOAN_TRANSACTIONS.fields])


def conform_loans(loans: DataFrame) -> DataFrame:
    """Loans in their declared types, canonical status, one row per loan.

    A null status takes the declared default ``ACTIVE``; any other value is
    trimmed and upper-cased and kept even when it is not a known status.
    """
    deduped = loans.dropDuplicates(["loan_id"])
    return deduped.select(*[
        (F.coalesce(canon("status"), F.lit("ACTIVE")) if f.name == "status" else F.col(f.name))
        .cast(f.dataType).alias(f.name)
        for f in LOANS.fields])


def active_loans(loans: DataFrame) -> DataFrame:
    """Loans whose status, trimmed and case ignored, is ACTIVE."""
    return loans.filter(canon("status") == F.lit("ACTIVE"))


def of_type(ledger: DataFrame, txn_type: str) -> DataFrame:
    """Rows of one canonical type from a ledger already passed through ``distinct_ledger``."""
    return ledger.filter(F.col("txn_type") == F.lit(txn_type))
