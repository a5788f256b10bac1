"""Reports over ranges of loans: the same rows as without them, in order, from one shuffle of each table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendaudit.operators import reports
from lendaudit.operators.loan_ranges import LoanRanges
from tests.helpers import rows_of, spark_frame

DAY = dt.date(2024, 1, 1)


@pytest.fixture
def ledger(spark):
    """Twenty loans, of which loan 7 holds most rows; some transactions twice, one before 1970, one of an unknown loan."""
    loans = [{"loan_id": i, "external_ref": f"L{i}" if i % 5 else None} for i in range(1, 21)]
    schedule, txns = [], []
    for i in range(1, 22):
        for k in range(30 if i == 7 else 4):
            schedule.append({"schedule_id": len(schedule), "loan_id": i, "due_date": DAY + dt.timedelta(10 * k), "grace_days": k % 6,
                             "expected_principal_due": Decimal(100 + k % 2), "expected_interest_due": Decimal(1)})
        for k in range(300 if i == 7 else 6):
            txns.append({"txn_id": len(txns), "loan_id": i, "txn_date": DAY + dt.timedelta(k), "amount": Decimal(k + 1),
                         "txn_type": ["REPAYMENT", " repayment", "PENALTY", "DISBURSEMENT"][k % 4]})
    txns[0]["txn_date"] = dt.date(1965, 3, 1)
    txns += txns[::9]
    return spark_frame(spark, loans, "loans"), spark_frame(spark, schedule, "loan_schedule"), spark_frame(spark, txns, "loan_transactions")


@pytest.mark.parametrize("count", [1, 2, 9])
def test_ranges_change_no_row_and_give_the_order(spark, ledger, count):
    loans, schedule, txns = ledger
    ranges = LoanRanges((txns, "txn_date"), (schedule, "due_date"), ranges=count)
    assert rows_of(reports.cashflow_summary(loans, txns, ranges)) == rows_of(reports.cashflow_summary(loans, txns))
    for plain, dealt, order in [
        (reports.schedule_vs_paid(schedule, loans, txns), reports.schedule_vs_paid(schedule, loans, txns, ranges), ["loan_id", "due_date", "expected_due"]),
        (reports.late_repayments(txns, loans, schedule), reports.late_repayments(txns, loans, schedule, ranges=ranges),
         ["loan_id", "repayment_date", "due_date", "amount"]),
    ]:
        got = dealt.sortWithinPartitions(*order)
        assert rows_of(got) == rows_of(plain)
        keys = [tuple(r) for r in got.select(*order).collect()]
        assert keys == sorted(keys)
        if count == 9:  # the large loan is spread over several tasks
            assert got.filter("loan_id = 7").select(F.spark_partition_id()).distinct().count() > 1


def test_pairs_are_not_shuffled_to_be_put_in_order(spark, ledger):
    loans, schedule, txns = ledger
    ranges = LoanRanges((txns, "txn_date"), (schedule, "due_date"), ranges=9)
    report = reports.late_repayments(txns, loans, schedule, ranges=ranges).sortWithinPartitions("loan_id", "repayment_date")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan[:plan.index("Join")]
