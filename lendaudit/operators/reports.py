"""Investigation reports: cash flow, schedule against paid, late repayments, findings.

None of them takes the audit window; they read the whole ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import canon, wide_money, zero_money
from lendaudit.operators.ledger import DISTINCT_LEDGER_SQL, distinct_ledger
from lendaudit.operators.loan_ranges import RANGE, LoanRanges
from lendaudit.operators.rules import daily_repayments
from lendaudit.operators.skew import balanced_join, hot_keys, plain_join

CASH_KINDS = [("DISBURSEMENT", "total_disbursed"), ("PASS_THROUGH", "total_passed_through"),
              ("REPAYMENT", "total_repaid"), ("PENALTY", "total_penalties")]


def _typed_sum(txn_type: str) -> Column:
    return F.sum(F.when(F.col("txn_type") == txn_type, F.col("amount")))


def loan_cash_totals(txns: DataFrame, types: list[str] | None = None, ranges: LoanRanges | None = None) -> DataFrame:
    """Per loan of the ledger: the totals by type (null when a type has no rows), of all four or of ``types``.

    One aggregation with conditional sums; it combines map-side, so a loan
    with many rows costs one row per task in the shuffle.  With ``ranges``, a
    loan's rows lie together, and almost every loan costs one row in all.
    """
    kinds = [(t, name) for t, name in CASH_KINDS if types is None or t in types]
    wanted = [t for t, _ in kinds]
    ledger = ranges.ledger(txns, wanted) if ranges else distinct_ledger(txns, types=wanted)
    return ledger.groupBy("loan_id").agg(*[_typed_sum(t).alias(name) for t, name in kinds])


def cashflow_summary(loans: DataFrame, txns: DataFrame, ranges: LoanRanges | None = None) -> DataFrame:
    """Four cash totals for every loan in ``loans``; 0.00 where there are none.

    The ledger is aggregated before the join, so the join is one row per loan
    on both sides.  ADJUSTMENT rows and rows of unknown loans count nowhere.
    """
    totals = loan_cash_totals(txns, ranges=ranges)
    joined = loans.select("loan_id", "external_ref").join(totals, "loan_id", "left")
    return joined.select(
        "loan_id", "external_ref",
        *[wide_money(F.coalesce(F.col(name), zero_money())).alias(name) for _, name in CASH_KINDS])


def schedule_vs_paid(schedule: DataFrame, loans: DataFrame, txns: DataFrame, ranges: LoanRanges | None = None) -> DataFrame:
    """Each instalment's amount due against repayments dated exactly on its due date.

    One row per distinct ``(loan_id, external_ref, due_date, expected_due)``.
    Repayments are summed per day before the join, and each schedule row in a
    group adds that day's sum once, so two identical schedule rows double it.
    With ``ranges``, the rows lie in the ranges of their loan and due date.
    """
    due = schedule.select("loan_id", "due_date", (F.col("expected_principal_due") + F.col("expected_interest_due")).alias("expected_due"))
    refs, keys = loans.select("loan_id", "external_ref"), ["loan_id"]
    if ranges:
        due, refs, keys = ranges.deal(due, "due_date"), ranges.deal_from(refs), [RANGE, "loan_id"]
        paid = ranges.ledger(txns, ["REPAYMENT"]).groupBy(*keys, "txn_date").agg(F.sum("amount").alias("paid"))
    else:
        paid = daily_repayments(txns)
    rows = due.join(refs, keys).join(paid.withColumnRenamed("txn_date", "due_date"), [*keys, "due_date"], "left")
    return (rows.groupBy(*keys, "external_ref", "due_date", "expected_due")
            .agg(wide_money(F.coalesce(F.sum("paid"), zero_money())).alias("actual_paid")).drop(RANGE))


def late_repayments(txns: DataFrame, loans: DataFrame, schedule: DataFrame,
                    target_tasks: int | None = None, ranges: LoanRanges | None = None) -> DataFrame:
    """Every pairing of a repayment with an earlier instalment whose grace it missed.

    A repayment pairs with every such instalment of its loan, with no limit on
    age and no penalty test.  The schedule is joined to ``loans`` first (one
    small row per instalment), and the repayments are joined to it with
    ``balanced_join`` so that a loan holding many repayments is spread over
    several tasks rather than one.  With ``ranges``, these spread it instead,
    and the pairs lie in the ranges of their loan and repayment date.
    """
    due, refs = schedule.select("loan_id", "due_date", "grace_days"), loans.select("loan_id", "external_ref")

    def late(left, right) -> Column:
        return (right("due_date") <= left("txn_date")) & (left("txn_date") > F.date_add(right("due_date"), right("grace_days")))

    if ranges:
        keys = [RANGE, "loan_id"]
        due = ranges.deal_from(due, "due_date").join(ranges.deal_from(refs), keys)
        pairs = plain_join(ranges.ledger(txns, ["REPAYMENT"]), due, keys, "inner", late)
    else:
        rep = distinct_ledger(txns, types=["REPAYMENT"]).select("txn_id", "loan_id", "txn_date", "amount")
        # Hot loans are counted on the raw rows, which needs no de-duplication shuffle.
        hot = hot_keys(txns.filter(canon("txn_type") == "REPAYMENT").select("loan_id"), ["loan_id"], target_tasks)
        pairs = balanced_join(rep, due.join(refs, "loan_id"), ["loan_id"], hot=hot, condition=late,
                              spread=F.xxhash64("txn_id"), target_tasks=target_tasks)
    return pairs.select(
        "loan_id", "external_ref", "due_date", "grace_days",
        F.col("txn_date").alias("repayment_date"),
        F.datediff("txn_date", "due_date").cast("int").alias("days_after_due"),
        "amount")


def severity_rank(c: str | Column) -> Column:
    """HIGH 3, MEDIUM 2, LOW 1 (the ENUM's declared order); unknown text 0."""
    return F.coalesce(F.array_position(F.array(F.lit("LOW"), F.lit("MEDIUM"), F.lit("HIGH")),
                                       canon(c)).cast("int"), F.lit(0))


def findings_report(findings: DataFrame, loans: DataFrame) -> DataFrame:
    """Findings of known loans with the loan reference, newest and most severe first."""
    joined = balanced_join(findings, loans.select("loan_id", "external_ref"), ["loan_id"],
                           spread=F.xxhash64("finding_id"))
    return (joined.orderBy(F.col("created_at").desc(), severity_rank("severity").desc(),
                           F.col("finding_id").asc())
            .select("finding_id", "external_ref", "loan_id", "rule_code", "severity",
                    "expected_value", "actual_value", "delta_value", "details", "created_at"))


def register_views(loans: DataFrame, schedule: DataFrame, txns: DataFrame, findings: DataFrame) -> list[str]:
    """Offer the four reports to SQL users as session views, and return the views' names."""
    views = {"vw_findings": findings_report(findings, loans), "vw_loan_cashflow_summary": cashflow_summary(loans, txns),
             "vw_schedule_vs_paid": schedule_vs_paid(schedule, loans, txns),
             "vw_late_repayments": late_repayments(txns, loans, schedule)}
    for name, report in views.items():
        report.createOrReplaceTempView(name)
    return list(views)


# ---- reference SQL (DuckDB) ------------------------------------------------

CASHFLOW_SUMMARY_SQL = f"""
WITH t AS (
  SELECT loan_id,
         sum(CASE WHEN txn_type = 'DISBURSEMENT' THEN amount END) AS d,
         sum(CASE WHEN txn_type = 'PASS_THROUGH' THEN amount END) AS p,
         sum(CASE WHEN txn_type = 'REPAYMENT' THEN amount END) AS r,
         sum(CASE WHEN txn_type = 'PENALTY' THEN amount END) AS n
  FROM {DISTINCT_LEDGER_SQL} l GROUP BY loan_id)
SELECT l.loan_id, l.external_ref,
       CAST(coalesce(t.d, 0) AS DECIMAL(24,2)) AS total_disbursed,
       CAST(coalesce(t.p, 0) AS DECIMAL(24,2)) AS total_passed_through,
       CAST(coalesce(t.r, 0) AS DECIMAL(24,2)) AS total_repaid,
       CAST(coalesce(t.n, 0) AS DECIMAL(24,2)) AS total_penalties
FROM loans l LEFT JOIN t ON t.loan_id = l.loan_id"""

SCHEDULE_VS_PAID_SQL = f"""
WITH paid AS (SELECT loan_id, txn_date, sum(amount) AS paid FROM {DISTINCT_LEDGER_SQL} l
              WHERE txn_type = 'REPAYMENT' GROUP BY loan_id, txn_date)
SELECT s.loan_id, l.external_ref, s.due_date, s.expected_principal_due + s.expected_interest_due AS expected_due,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(24,2)) AS actual_paid
FROM loan_schedule s JOIN loans l ON l.loan_id = s.loan_id
LEFT JOIN paid p ON p.loan_id = s.loan_id AND p.txn_date = s.due_date
GROUP BY s.loan_id, l.external_ref, s.due_date, s.expected_principal_due + s.expected_interest_due"""
