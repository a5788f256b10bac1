"""Reference SQL (DuckDB) of the queries whose result SQL can state, keyed by query name.

Each statement reads the raw tables, registered as views under their own
names, with the default parameters of ``lendaudit.plans.defaults``.  The
statements live beside the operators they describe; this module only
collects them.
"""

from lendaudit.operators import (
    accrual, allocation, cashflow, findings, graph, ledger, postings, quality, reports, rules, settlement,
)
from lendaudit.plans import jobs
from lendaudit.streaming import ledger_streams

ORACLE_SQL: dict[str, str] = {
    "r001_pass_through_shortfall": rules.R001_PASS_THROUGH_SHORTFALL_SQL,
    "r002_repayment_shortfall": rules.R002_REPAYMENT_SHORTFALL_SQL,
    "r003_late_without_penalty": rules.R003_LATE_WITHOUT_PENALTY_SQL,
    "r004_duplicate_repayments": rules.R004_DUPLICATE_REPAYMENTS_SQL,
    "repayment_allocation": allocation.REPAYMENT_ALLOCATION_SQL,
    "conform_transactions": ledger.CONFORM_TRANSACTIONS_SQL,
    "conform_loans": ledger.CONFORM_LOANS_SQL,
    "cashflow_summary": reports.CASHFLOW_SUMMARY_SQL,
    "schedule_vs_paid": reports.SCHEDULE_VS_PAID_SQL,
    "schedule_interest": accrual.SCHEDULE_INTEREST_SQL,
    "accrue_month": accrual.ACCRUE_MONTH_SQL,
    "upsert_accruals": accrual.UPSERT_ACCRUALS_SQL,
    "accrue_range": accrual.ACCRUE_RANGE_SQL,
    "accrual_vs_schedule_interest": accrual.ACCRUAL_VS_SCHEDULE_INTEREST_SQL,
    "accrual_gaps": accrual.ACCRUAL_GAPS_SQL,
    "accrual_balance_drift": accrual.ACCRUAL_BALANCE_DRIFT_SQL,
    "interest_income_by_lender_month": accrual.INTEREST_INCOME_BY_LENDER_MONTH_SQL,
    "loan_cash_timeline": cashflow.LOAN_CASH_TIMELINE_SQL,
    "monthly_cashflow_by_type": cashflow.MONTHLY_CASHFLOW_BY_TYPE_SQL,
    "counterparty_flow_totals": cashflow.COUNTERPARTY_FLOW_TOTALS_SQL,
    "company_statements": cashflow.COMPANY_STATEMENTS_SQL,
    "vintage_repayment_curves": cashflow.VINTAGE_REPAYMENT_CURVES_SQL,
    "company_net_position": cashflow.COMPANY_NET_POSITION_SQL,
    "posting_lag_by_month": cashflow.POSTING_LAG_BY_MONTH_SQL,
    "pass_through_reconciliation": cashflow.PASS_THROUGH_RECONCILIATION_SQL,
    "top_shortfall_loans": cashflow.TOP_SHORTFALL_LOANS_SQL,
    "intermediary_pass_through_rate": cashflow.INTERMEDIARY_PASS_THROUGH_RATE_SQL,
    "lender_exposure": cashflow.LENDER_EXPOSURE_SQL,
    "upcoming_dues_by_lender": cashflow.UPCOMING_DUES_BY_LENDER_SQL,
    "flow_direction_check": cashflow.FLOW_DIRECTION_CHECK_SQL,
    "loan_investigation_summary": cashflow.LOAN_INVESTIGATION_SUMMARY_SQL,
    "purge_recent_findings": findings.PURGE_RECENT_FINDINGS_SQL,
    "findings_by_rule_month": findings.FINDINGS_BY_RULE_MONTH_SQL,
    "loan_findings_profile": findings.LOAN_FINDINGS_PROFILE_SQL,
    "findings_run_diff": findings.FINDINGS_RUN_DIFF_SQL,
    "instalment_settlement": settlement.INSTALMENT_SETTLEMENT_SQL,
    "delinquency_aging": settlement.DELINQUENCY_AGING_SQL,
    "roll_rate_matrix": settlement.ROLL_RATE_MATRIX_SQL,
    "closed_loan_underpayment": settlement.CLOSED_LOAN_UNDERPAYMENT_SQL,
    "penalty_coverage_by_month": settlement.PENALTY_COVERAGE_BY_MONTH_SQL,
    "top_late_intermediaries": settlement.TOP_LATE_INTERMEDIARIES_SQL,
    "check_domains": quality.CHECK_DOMAINS_SQL,
    "check_unique_keys": quality.CHECK_UNIQUE_KEYS_SQL,
    "check_references": quality.CHECK_REFERENCES_SQL,
    "raw_extract_load": quality.RAW_EXTRACT_LOAD_SQL,
    "validate_postings": postings.VALIDATE_POSTINGS_SQL,
    "posting_rejections_summary": postings.POSTING_REJECTIONS_SUMMARY_SQL,
    "posting_batch_load": postings.POSTING_BATCH_LOAD_SQL,
    "posting_stream": postings.POSTING_BATCH_LOAD_SQL,
    "monthly_accrual_close": jobs.MONTHLY_ACCRUAL_CLOSE_SQL,
    "accrual_backfill": jobs.ACCRUAL_BACKFILL_SQL,
    "ledger_month_partitions": jobs.LEDGER_MONTH_PARTITIONS_SQL,
    "stream_cashflow_totals": ledger_streams.STREAM_CASHFLOW_TOTALS_SQL,
    "stream_duplicate_repayment_alerts": ledger_streams.STREAM_DUPLICATE_REPAYMENT_ALERTS_SQL,
    "stream_intermediary_daily_inflow": ledger_streams.STREAM_INTERMEDIARY_DAILY_INFLOW_SQL,
    "stream_late_penalty_watch": ledger_streams.STREAM_LATE_PENALTY_WATCH_SQL,
    "counterparty_groups": graph.COUNTERPARTY_GROUPS_SQL,
}
