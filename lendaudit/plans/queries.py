"""Standard jobs over a ledger folder, each a function of ``(spark, folder)``.

Each reads the tables it needs from ``folder`` with their declared schemas and
applies one operator with the default parameters of ``lendaudit.plans.defaults``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.operators import (
    accrual, allocation, cashflow, evidence, findings, graph, ledger, postings, quality, reports, returns, rules,
    settlement, sketches,
)
from lendaudit.plans import defaults as D
from lendaudit.sources import read_table
from lendaudit.sources.schemas import STORED_TABLES


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def r001_pass_through_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return rules.r001_pass_through_shortfall(txns, D.AUDIT_START, D.AUDIT_END)


def r002_repayment_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    sched, txns = _t(spark, folder, "loan_schedule", "loan_transactions")
    return rules.r002_repayment_shortfall(sched, txns, D.AUDIT_START, D.AUDIT_END)


def r003_late_without_penalty(spark: SparkSession, folder: str) -> DataFrame:
    sched, txns = _t(spark, folder, "loan_schedule", "loan_transactions")
    return rules.r003_late_without_penalty(sched, txns, D.AUDIT_START, D.AUDIT_END)


def r004_duplicate_repayments(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return rules.r004_duplicate_repayments(txns, D.AUDIT_START, D.AUDIT_END)


def r005_accrual_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    acc, loans = _t(spark, folder, "accruals_monthly", "loans")
    return rules.r005_accrual_mismatch(acc, loans, D.AUDIT_START, D.AUDIT_END)


def cashflow_summary(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return reports.cashflow_summary(loans, txns)


def schedule_vs_paid(spark: SparkSession, folder: str) -> DataFrame:
    sched, loans, txns = _t(spark, folder, "loan_schedule", "loans", "loan_transactions")
    return reports.schedule_vs_paid(sched, loans, txns)


def late_repayments(spark: SparkSession, folder: str) -> DataFrame:
    txns, loans, sched = _t(spark, folder, "loan_transactions", "loans", "loan_schedule")
    return reports.late_repayments(txns, loans, sched)


def findings_report(spark: SparkSession, folder: str) -> DataFrame:
    findings, loans = _t(spark, folder, "audit_findings", "loans")
    return reports.findings_report(findings, loans)


# ---- accrual ---------------------------------------------------------------

def schedule_interest(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched = _t(spark, folder, "loans", "loan_schedule")
    return accrual.schedule_interest(loans, sched)


def accrue_month(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, acc = _t(spark, folder, "loans", "loan_schedule", "accruals_monthly")
    return accrual.accrue_month(loans, sched, acc, D.ACCRUAL_DATE)


def upsert_accruals(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, acc = _t(spark, folder, "loans", "loan_schedule", "accruals_monthly")
    return accrual.upsert_accruals(acc, accrual.accrue_month(loans, sched, acc, D.ACCRUAL_DATE))


def accrue_range(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, acc = _t(spark, folder, "loans", "loan_schedule", "accruals_monthly")
    return accrual.accrue_range(loans, sched, acc, D.RANGE_FIRST, D.RANGE_LAST)


def accrual_gaps(spark: SparkSession, folder: str) -> DataFrame:
    (acc,) = _t(spark, folder, "accruals_monthly")
    return accrual.accrual_gaps(acc)


def accrual_balance_drift(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, acc = _t(spark, folder, "loans", "loan_schedule", "accruals_monthly")
    return accrual.accrual_balance_drift(loans, sched, acc)


def interest_income_by_lender_month(spark: SparkSession, folder: str) -> DataFrame:
    loans, acc = _t(spark, folder, "loans", "accruals_monthly")
    return accrual.interest_income_by_lender_month(loans, acc)


# ---- data quality ----------------------------------------------------------

def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in STORED_TABLES}


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(_stored(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(_stored(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_references(_stored(spark, folder))


def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return ledger.conform_transactions(txns)


def conform_loans(spark: SparkSession, folder: str) -> DataFrame:
    (loans,) = _t(spark, folder, "loans")
    return ledger.conform_loans(loans)


# ---- postings --------------------------------------------------------------

def validate_postings(spark: SparkSession, folder: str) -> DataFrame:
    p, loans, comp, txns = _t(spark, folder, "postings", "loans", "companies", "loan_transactions")
    return postings.validate_postings(p, loans, comp, txns)


def posting_rejections_summary(spark: SparkSession, folder: str) -> DataFrame:
    p, loans, comp, txns = _t(spark, folder, "postings", "loans", "companies", "loan_transactions")
    return postings.posting_rejections_summary(p, loans, comp, txns)


# ---- findings --------------------------------------------------------------

def purge_recent_findings(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "audit_findings")
    return findings.purge_recent_findings(f, D.AUDIT_RUN_TS)


def assign_finding_ids(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns, acc, f = _t(spark, folder, "loans", "loan_schedule", "loan_transactions",
                                    "accruals_monthly", "audit_findings")
    new = rules.all_rules(loans, sched, txns, acc, D.AUDIT_START, D.AUDIT_END)
    start = f.agg(F.coalesce(F.max("finding_id"), F.lit(0))).scalar()
    return findings.number_findings(new, start).select("finding_id", "loan_id", "rule_code", "details")


def findings_by_rule_month(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "audit_findings")
    return findings.findings_by_rule_month(f)


def loan_findings_profile(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "audit_findings")
    return findings.loan_findings_profile(f)


def findings_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "audit_findings")
    return findings.findings_run_diff(f, D.DIFF_PREVIOUS_DAY, D.DIFF_CURRENT_DAY)


def findings_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "audit_findings")
    return findings.findings_review_sample(f, D.SAMPLE_PER_RULE, D.SAMPLE_SEED)


# ---- cash flow -------------------------------------------------------------

def loan_cash_timeline(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return cashflow.loan_cash_timeline(txns)


def monthly_cashflow_by_type(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return cashflow.monthly_cashflow_by_type(txns)


def counterparty_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return cashflow.counterparty_flow_totals(txns)


def company_net_position(spark: SparkSession, folder: str) -> DataFrame:
    comp, txns = _t(spark, folder, "companies", "loan_transactions")
    return cashflow.company_net_position(comp, txns)


def posting_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return cashflow.posting_lag_by_month(txns)


def pass_through_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return cashflow.pass_through_reconciliation(loans, txns)


def top_shortfall_loans(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return cashflow.top_shortfall_loans(loans, txns)


def intermediary_pass_through_rate(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return cashflow.intermediary_pass_through_rate(loans, txns)


def lender_exposure(spark: SparkSession, folder: str) -> DataFrame:
    (loans,) = _t(spark, folder, "loans")
    return cashflow.lender_exposure(loans)


def upcoming_dues_by_lender(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched = _t(spark, folder, "loans", "loan_schedule")
    return cashflow.upcoming_dues_by_lender(loans, sched, D.DUES_FROM, D.DUES_TO)


def flow_direction_check(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return cashflow.flow_direction_check(loans, txns)


def loan_investigation_summary(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns, f = _t(spark, folder, "loans", "loan_schedule", "loan_transactions", "audit_findings")
    return cashflow.loan_investigation_summary(loans, sched, txns, f, D.AS_OF)


# ---- settlement and arrears ------------------------------------------------

def instalment_settlement(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return settlement.instalment_settlement(loans, sched, txns)


def delinquency_aging(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return settlement.delinquency_aging(loans, sched, txns, D.AS_OF)


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return settlement.roll_rate_matrix(loans, sched, txns, D.ROLL_FIRST_MONTH_END, D.ROLL_LAST_MONTH_END)


def approx_days_late_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return settlement.approx_days_late_quantiles(loans, sched, txns)


def closed_loan_underpayment(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return settlement.closed_loan_underpayment(loans, sched, txns)


def penalty_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    sched, txns = _t(spark, folder, "loan_schedule", "loan_transactions")
    return settlement.penalty_coverage_by_month(sched, txns)


def top_late_intermediaries(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return settlement.top_late_intermediaries(loans, sched, txns)


# ---- estimates and graph ---------------------------------------------------

def approx_distinct_borrowers_per_lender(spark: SparkSession, folder: str) -> DataFrame:
    (loans,) = _t(spark, folder, "loans")
    return sketches.approx_distinct_borrowers_per_lender(loans)


def approx_heavy_loans(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return sketches.approx_heavy_loans(txns)


def counterparty_groups(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return graph.counterparty_groups(txns)


# ---- explaining payments and findings ---------------------------------------

def repayment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    sched, txns = _t(spark, folder, "loan_schedule", "loan_transactions")
    return allocation.repayment_allocation(sched, txns)


def finding_evidence(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns, acc = _t(spark, folder, "loans", "loan_schedule", "loan_transactions", "accruals_monthly")
    return evidence.finding_evidence(loans, sched, txns, acc, D.AUDIT_START, D.AUDIT_END)


def audit_restatement(spark: SparkSession, folder: str) -> DataFrame:
    sched, txns = _t(spark, folder, "loan_schedule", "loan_transactions")
    return evidence.audit_restatement(sched, txns, D.AUDIT_START, D.AUDIT_END, D.RESTATED_AS_OF)


def loan_realized_return(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return returns.loan_realized_return(loans, txns)


def accrual_vs_schedule_interest(spark: SparkSession, folder: str) -> DataFrame:
    sched, acc = _t(spark, folder, "loan_schedule", "accruals_monthly")
    return accrual.accrual_vs_schedule_interest(sched, acc)


def intermediary_settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    loans, txns = _t(spark, folder, "loans", "loan_transactions")
    return settlement.intermediary_settlement_lag(loans, txns)


def vintage_repayment_curves(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return cashflow.vintage_repayment_curves(loans, sched, txns, D.VINTAGE_LAST_MONTH)
