"""The audit as the investigation starts from it: run the rules, then read the findings report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendaudit.operators import reports
from lendaudit.plans import defaults as D
from lendaudit.plans.jobs import audit_findings_after_run
from lendaudit.sources import read_table


def audit_findings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Findings table after an audit over the default window, newest and most severe first.

    This is the plan of an audit run without its write: earlier findings of
    the last day are dropped and the five rules' findings added.
    """
    t = {n: read_table(spark, folder, n) for n in
         ["loans", "loan_schedule", "loan_transactions", "accruals_monthly", "audit_findings"]}
    table = audit_findings_after_run(t["loans"], t["loan_schedule"], t["loan_transactions"],
                                     t["accruals_monthly"], t["audit_findings"],
                                     D.AUDIT_START, D.AUDIT_END, D.AUDIT_RUN_TS)
    return reports.findings_report(table, t["loans"])
