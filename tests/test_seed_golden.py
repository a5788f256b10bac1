"""The demo ledger gives the findings and reports worked out by hand from the audit's rules."""

from __future__ import annotations

from decimal import Decimal as D

from lendaudit.operators import accrual, reports, rules, settlement
from lendaudit.operators.findings import number_findings
from tests import seed

START, END = "2025-10-01", "2026-01-31"


def test_audit_findings(spark):
    t = seed.tables(spark)
    found = number_findings(rules.all_rules(t["loans"], t["loan_schedule"], t["loan_transactions"],
                                            t["accruals_monthly"], START, END), 0)
    rows = sorted((r.finding_id, r.rule_code, r.severity, r.loan_id, r.expected_value, r.actual_value,
                   r.delta_value, r.details) for r in found.collect())
    assert rows == [
        (1, "R001", "HIGH", 3, D("36000.00"), D("35500.00"), D("500.00"),
         "Pass-through shortfall. Disbursed=36000.00, Passed=35500.00"),
        (2, "R002", "HIGH", 1, D("2165.00"), D("2100.00"), D("65.00"),
         "Repayment shortfall on 2025-11-20. Expected=2165.00, Paid=2100.00"),
        (3, "R002", "HIGH", 1, D("2150.00"), D("0.00"), D("2150.00"),
         "Repayment shortfall on 2025-12-20. Expected=2150.00, Paid=0.00"),
        (4, "R002", "HIGH", 2, D("1075.00"), D("0.00"), D("1075.00"),
         "Repayment shortfall on 2025-11-10. Expected=1075.00, Paid=0.00"),
        (5, "R002", "HIGH", 3, D("2180.00"), D("0.00"), D("2180.00"),
         "Repayment shortfall on 2025-12-01. Expected=2180.00, Paid=0.00"),
        # A later instalment's payment is also a late one for the instalment before.
        (6, "R003", "MEDIUM", 1, None, None, None,
         "Late repayment on 2025-11-20 for due 2025-10-20 (grace 7d) but no penalty posted near repayment."),
        (7, "R003", "MEDIUM", 2, None, None, None,
         "Late repayment on 2025-12-10 for due 2025-11-10 (grace 3d) but no penalty posted near repayment."),
        (8, "R004", "MEDIUM", 2, None, None, None,
         "Duplicate repayment detected on 2025-12-10 amount=1062.50 count=2"),
        (9, "R005", "LOW", 1, D("150.00"), D("156.25"), D("-6.25"),
         "Interest accrual mismatch for 2025-12-01. Expected=150.00, Actual=156.25")]


def test_cashflow_summary(spark):
    t = seed.tables(spark)
    rows = {r.loan_id: tuple(r)[2:] for r in reports.cashflow_summary(t["loans"], t["loan_transactions"]).collect()}
    assert rows == {
        1: (D("24000.00"), D("24000.00"), D("6430.00"), D("40.00")),
        2: (D("6000.00"), D("6100.00"), D("3200.00"), D("0.00")),
        3: (D("36000.00"), D("35500.00"), D("0.00"), D("0.00")),
    }


def test_schedule_vs_paid(spark):
    t = seed.tables(spark)
    rows = reports.schedule_vs_paid(t["loan_schedule"], t["loans"], t["loan_transactions"]).collect()
    assert len(rows) == 6
    assert sorted((r.loan_id, str(r.due_date), r.expected_due, r.actual_paid) for r in rows if r.actual_paid > 0) == [
        (1, "2025-10-20", D("2180.00"), D("2180.00")), (1, "2025-11-20", D("2165.00"), D("2100.00")),
        (2, "2025-12-10", D("1062.50"), D("2125.00"))]


def test_late_repayments(spark):
    t = seed.tables(spark)
    rows = reports.late_repayments(t["loan_transactions"], t["loans"], t["loan_schedule"]).collect()
    assert sorted((r.loan_id, str(r.due_date), r.days_after_due, r.amount) for r in rows) == [
        (1, "2025-10-20", 31, D("2100.00")), (1, "2025-10-20", 71, D("2150.00")), (1, "2025-11-20", 40, D("2150.00")),
        (1, "2025-12-20", 10, D("2150.00")), (2, "2025-11-10", 30, D("1062.50")), (2, "2025-11-10", 30, D("1062.50"))]


def test_reports_answer_by_name(spark):
    t = seed.tables(spark)
    names = reports.register_views(t["loans"], t["loan_schedule"], t["loan_transactions"], t["audit_findings"])
    assert [spark.table(n).count() for n in names] == [0, 3, 6, 6]
    assert spark.sql("SELECT sum(total_penalties) FROM vw_loan_cashflow_summary WHERE loan_id = 1").first()[0] == D("40.00")


def test_schedule_interest_prices_the_ledger(spark):
    t = seed.tables(spark)
    rows = accrual.schedule_interest(t["loans"], t["loan_schedule"]).collect()
    assert all(r.difference == 0 for r in rows)
    assert {(r.loan_id, str(r.due_date)): r.computed_interest for r in rows}[(2, "2025-12-10")] == D("62.50")


def _accrued(spark, month):
    t = seed.tables(spark)
    rows = accrual.accrue_month(t["loans"], t["loan_schedule"], t["accruals_monthly"], month).collect()
    return {r.loan_id: (str(r.opening_principal), str(r.interest_accrued), str(r.closing_principal))
            for r in rows}


def test_accrued_months(spark):
    assert _accrued(spark, "2025-10-15") == {1: ("24000.00", "180.00", "22000.00"), 2: ("6000.00", "75.00", "6000.00"),
                                             3: ("36000.00", "180.00", "36000.00")}
    # Loan 3 has no November row, so December starts from its principal.
    assert _accrued(spark, "2025-12-01") == {1: ("20000.00", "150.00", "18000.00"), 2: ("5000.00", "62.50", "4000.00"),
                                             3: ("36000.00", "180.00", "34000.00")}


def test_instalments_settle_as_worked_out_by_hand(spark):
    t = seed.tables(spark)
    rows = settlement.instalment_settlement(t["loans"], t["loan_schedule"], t["loan_transactions"]).collect()
    got = {r.schedule_id: str(r.settled_date) for r in rows}
    # Loan 1 owes 2180, 4345 and 6495 in all and has paid 2180, 4280 and 6430 by its three dates.
    assert got == {31: "2025-10-20", 32: "2025-12-30", 33: "None", 41: "2025-11-13", 42: "2025-12-10", 51: "None"}


def test_findings_report_orders_newest_then_most_severe(spark):
    import datetime as dt
    t = seed.tables(spark)
    ts1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    ts2 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    base = {"expected_value": None, "actual_value": None, "delta_value": None, "details": "x"}
    rows = [dict(base, finding_id=1, loan_id=1, rule_code="R005", severity="LOW", created_at=ts2),
            dict(base, finding_id=2, loan_id=1, rule_code="R001", severity="HIGH", created_at=ts1),
            dict(base, finding_id=3, loan_id=2, rule_code="R003", severity="MEDIUM", created_at=ts2),
            dict(base, finding_id=4, loan_id=3, rule_code="R002", severity="HIGH", created_at=ts2),
            dict(base, finding_id=5, loan_id=99, rule_code="R002", severity="HIGH", created_at=ts2)]
    f = seed.tables(spark, audit_findings=rows)["audit_findings"]
    out = [r.finding_id for r in reports.findings_report(f, t["loans"]).collect()]
    assert out == [4, 3, 1, 2]
