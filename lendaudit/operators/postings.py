"""Validating and posting a feed of incoming transactions.

A posting is checked in a fixed order and gets the first reason it fails, or
none.  Re-sent copies of a posting (same ``seq``) count once.  Among postings
that pass every other check and share a loan, type and reference, the lowest
``seq`` wins, exactly as if they had been posted one at a time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import canon, timestamp_lit
from lendaudit.operators.ids import assign_ids
from lendaudit.operators.skew import balanced_join, hot_values_by_column
from lendaudit.sources.schemas import LOAN_TRANSACTIONS, MONEY, TXN_TYPES

REASON_INVALID_VALUE = "Invalid value"
REASON_AMOUNT = "Amount must be > 0"
REASON_TYPE = "Invalid txn_type"
REASON_LOAN = "Invalid loan_id"
REASON_MISSING = "Missing required value"
REASON_COMPANY = "Invalid company_id"
REASON_DUPLICATE = "Duplicate external_ref"

# What two postings share when one repeats the other's reference.
REFERENCE_KEY = ["loan_id", "_type", "_ref"]

MAX_MONEY = Decimal("1000000000000")  # 10^12: the first magnitude decimal(14,2) cannot hold


def _ref_key(c: str | Column) -> Column:
    return F.lower(F.col(c) if isinstance(c, str) else c)


def check_each(postings: DataFrame, loans: DataFrame, companies: DataFrame,
               ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check every posting by itself: against loans, companies and the rows already in ``ledger``.

    Returns the feed, one row per ``seq``, in two parts: the postings with a
    reference, and those without.  Added columns: ``amount_2dp`` (rounded half
    away from zero), ``_type`` (trimmed, upper-cased), ``_ref`` (the reference as
    compared) and ``reason``.  The ledger is first cut to the references the feed
    carries (a semi-join whose small side, the feed's keys, adaptive execution can
    broadcast) and only then de-duplicated, so a batch never shuffles the
    whole ledger.
    """
    p = (postings.dropDuplicates(["seq"])
         .withColumn("amount_2dp", F.round(F.col("amount"), 2))
         .withColumn("_type", canon("txn_type"))
         .withColumn("_ref", _ref_key("external_ref")))
    loan_ids = loans.select("loan_id").distinct().withColumn("_loan_ok", F.lit(True))
    comp = companies.select("company_id").distinct()
    from_ok = comp.select(F.col("company_id").alias("from_company_id"), F.lit(True).alias("_from_ok"))
    to_ok = comp.select(F.col("company_id").alias("to_company_id"), F.lit(True).alias("_to_ok"))
    feed_keys = p.filter(F.col("_ref").isNotNull()).select(*REFERENCE_KEY).distinct()
    ledger_keys = (ledger.filter(F.col("external_ref").isNotNull())
                   .select("loan_id", canon("txn_type").alias("_type"), _ref_key("external_ref").alias("_ref")))
    seen = (ledger_keys.join(feed_keys, REFERENCE_KEY, "left_semi").distinct()
            .withColumn("_seen", F.lit(True)))
    # One loan and one lender carry a large share of the feed, so the
    # look-ups to loans and companies are balanced joins.
    hot = hot_values_by_column(postings, ["loan_id", "from_company_id", "to_company_id"])
    p = balanced_join(p, loan_ids, ["loan_id"], how="left", spread=F.xxhash64("seq"), hot=hot["loan_id"])
    p = balanced_join(p, from_ok, ["from_company_id"], how="left", spread=F.xxhash64("seq"),
                      hot=hot["from_company_id"])
    p = balanced_join(p, to_ok, ["to_company_id"], how="left", spread=F.xxhash64("seq"),
                      hot=hot["to_company_id"])
    # Only postings with a reference can repeat one.  The others, of which a
    # single loan may have very many, skip the key look-up and the ranking.
    with_ref = p.filter(F.col("_ref").isNotNull()).join(seen, REFERENCE_KEY, "left")
    without_ref = p.filter(F.col("_ref").isNull()).withColumn("_seen", F.lit(None).cast("boolean"))
    invalid_value = ((F.abs(F.col("amount_2dp")) >= F.lit(MAX_MONEY))
                     | (F.char_length(F.trim(F.col("txn_type"))) > 20)
                     | (F.char_length(F.col("external_ref")) > 80)
                     | (F.char_length(F.col("notes")) > 255))
    missing = (F.col("txn_date").isNull() | F.col("txn_type").isNull()
               | F.col("from_company_id").isNull() | F.col("to_company_id").isNull()
               | F.col("amount").isNull())
    reason = (F.when(F.coalesce(invalid_value, F.lit(False)), F.lit(REASON_INVALID_VALUE))
              .when(F.col("amount_2dp") <= 0, F.lit(REASON_AMOUNT))
              .when(~F.col("_type").isin(*TXN_TYPES), F.lit(REASON_TYPE))
              .when(F.col("loan_id").isNull() | F.col("_loan_ok").isNull(), F.lit(REASON_LOAN))
              .when(missing, F.lit(REASON_MISSING))
              .when(F.col("_from_ok").isNull() | F.col("_to_ok").isNull(), F.lit(REASON_COMPANY))
              .when(F.col("_seen").isNotNull(), F.lit(REASON_DUPLICATE)))
    used = ["_loan_ok", "_from_ok", "_to_ok", "_seen"]
    return with_ref.withColumn("reason", reason).drop(*used), without_ref.withColumn("reason", reason).drop(*used)


def first_claim(*also: Column | str) -> Column:
    """Place of a posting among those that share its reference and have passed so far, by ``seq``; null for others.

    ``also`` narrows the postings that are compared, for instance to one batch.
    """
    passed = F.col("reason").isNull()
    return F.when(passed, F.row_number().over(Window.partitionBy(*REFERENCE_KEY, *also, passed).orderBy("seq")))


def check_postings(postings: DataFrame, loans: DataFrame, companies: DataFrame,
                   ledger: DataFrame) -> DataFrame:
    """The feed, one row per ``seq``, with ``reason`` and the cleaned posting columns.

    ``ledger`` holds the rows already posted.  Added columns: ``amount_2dp``,
    ``_type`` and ``reason``, as in ``check_each``.
    """
    with_ref, without_ref = check_each(postings, loans, companies, ledger)
    # Among the postings that pass every other check, a key repeated in the
    # feed itself: the lowest seq wins.
    with_ref = with_ref.withColumn("reason", F.when(first_claim() > 1, F.lit(REASON_DUPLICATE)).otherwise(F.col("reason")))
    return with_ref.unionByName(without_ref).drop("_ref")


class BadPosting(ValueError):
    """A posting was refused in strict mode."""


def validate_postings(postings: DataFrame, loans: DataFrame, companies: DataFrame,
                      ledger: DataFrame, strict: bool = False) -> DataFrame:
    """Each incoming posting's first rejection reason, or null: ``seq, reason``.

    With ``strict``, the first bad posting raises ``BadPosting`` with its reason.
    """
    checked = check_postings(postings, loans, companies, ledger).select("seq", "reason")
    if strict:
        bad = checked.filter(F.col("reason").isNotNull()).orderBy("seq").first()
        if bad:
            raise BadPosting(f"posting {bad.seq}: {bad.reason}")
    return checked


def posting_rejections_summary(postings: DataFrame, loans: DataFrame, companies: DataFrame,
                               ledger: DataFrame) -> DataFrame:
    """Accepted and rejected postings per batch and reason (``ACCEPTED`` for none)."""
    checked = check_postings(postings, loans, companies, ledger)
    return (checked.groupBy("batch_id", F.coalesce(F.col("reason"), F.lit("ACCEPTED")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("postings")))


def accepted_ledger_rows(checked: DataFrame, start_id: int | Column, run_ts: str,
                         keep: list[str] | None = None, stored: bool = False) -> DataFrame:
    """Ledger rows for the accepted postings, with new ids increasing with ``seq``.

    The rows keep ``seq`` beside the ledger columns.  Ids run from
    ``start_id + 1`` in ``seq`` order.  ``stored`` says that ``checked`` is a
    stored table, which can be read more than once at little cost.
    """
    ok = checked.filter(F.col("reason").isNull())
    extra = keep or []
    rows = ok.select(
        "seq", *extra, "loan_id", "txn_date", F.col("_type").alias("txn_type"),
        "from_company_id", "to_company_id", F.col("amount_2dp").cast(MONEY).alias("amount"),
        "external_ref", "notes", timestamp_lit(run_ts).alias("created_at"))
    numbered = assign_ids(rows, "txn_id", start_id, order_by=["seq"], materialize=not stored)
    return numbered.select("seq", *extra, *[f.name for f in LOAN_TRANSACTIONS.fields])


# ---- reference SQL (DuckDB) ------------------------------------------------

_CHECKED_POSTINGS = """
WITH p AS (SELECT DISTINCT * FROM postings),
keys AS (SELECT DISTINCT loan_id, upper(trim(txn_type)) AS t, lower(external_ref) AS r
         FROM loan_transactions WHERE external_ref IS NOT NULL),
c AS (
  SELECT p.*, round(p.amount, 2) AS a2, upper(trim(p.txn_type)) AS t, lower(p.external_ref) AS r,
    CASE
      WHEN abs(round(p.amount, 2)) >= 1000000000000 OR length(trim(p.txn_type)) > 20
           OR length(p.external_ref) > 80 OR length(p.notes) > 255 THEN 'Invalid value'
      WHEN round(p.amount, 2) <= 0 THEN 'Amount must be > 0'
      WHEN upper(trim(p.txn_type)) NOT IN ('DISBURSEMENT', 'PASS_THROUGH', 'REPAYMENT', 'PENALTY', 'ADJUSTMENT')
        THEN 'Invalid txn_type'
      WHEN p.loan_id IS NULL OR p.loan_id NOT IN (SELECT loan_id FROM loans) THEN 'Invalid loan_id'
      WHEN p.txn_date IS NULL OR p.txn_type IS NULL OR p.from_company_id IS NULL OR p.to_company_id IS NULL
           OR p.amount IS NULL THEN 'Missing required value'
      WHEN p.from_company_id NOT IN (SELECT company_id FROM companies)
           OR p.to_company_id NOT IN (SELECT company_id FROM companies) THEN 'Invalid company_id'
      WHEN p.external_ref IS NOT NULL AND EXISTS (SELECT 1 FROM keys k WHERE k.loan_id = p.loan_id
           AND k.t = upper(trim(p.txn_type)) AND k.r = lower(p.external_ref)) THEN 'Duplicate external_ref'
    END AS reason0
  FROM p),
checked AS (
  SELECT *, CASE WHEN reason0 IS NULL AND r IS NOT NULL
                  AND row_number() OVER (PARTITION BY loan_id, t, r, reason0 IS NULL ORDER BY seq) > 1
                 THEN 'Duplicate external_ref' ELSE reason0 END AS reason
  FROM c)"""

VALIDATE_POSTINGS_SQL = _CHECKED_POSTINGS + "\nSELECT seq, reason FROM checked"

POSTING_REJECTIONS_SUMMARY_SQL = _CHECKED_POSTINGS + """
SELECT batch_id, coalesce(reason, 'ACCEPTED') AS reason, count(*) AS postings FROM checked GROUP BY 1, 2"""

POSTING_BATCH_LOAD_SQL = _CHECKED_POSTINGS + """
SELECT seq, CASE WHEN reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS outcome, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(txn_id) FROM loan_transactions)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS txn_id
FROM checked"""
