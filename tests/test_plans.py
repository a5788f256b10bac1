"""Plan shape: built-in expressions only, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from lendaudit.plans import queries

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

PLAN_CHECKED = ["r001_pass_through_shortfall", "r002_repayment_shortfall", "r003_late_without_penalty",
                "r004_duplicate_repayments", "r005_accrual_mismatch", "cashflow_summary", "schedule_vs_paid",
                "late_repayments", "findings_report", "accrue_range", "instalment_settlement",
                "delinquency_aging", "roll_rate_matrix", "check_domains", "check_unique_keys",
                "check_references", "validate_postings", "flow_direction_check", "top_late_intermediaries"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_or_cartesian_operators(spark, small_folder, name):
    plan = physical_plan(getattr(queries, name)(spark, small_folder))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_window_filter_reaches_the_parquet_scan(spark, small_folder):
    plan = physical_plan(queries.r004_duplicate_repayments(spark, small_folder))
    assert "PushedFilters: [IsNotNull(txn_date), GreaterThanOrEqual(txn_date,2025-10-01)" in plan


def test_scan_reads_only_needed_columns(spark, small_folder):
    plan = physical_plan(queries.r001_pass_through_shortfall(spark, small_folder))
    assert "notes" not in plan and "external_ref" not in plan
