"""A small ledger, made up for the tests, whose findings and reports can be worked out by hand.

Three loans between one lender, borrower and intermediary.  Loan 1 was passed
through before the audit window; it is paid in full, then 65.00 short, then ten days
late with a penalty.  Loan 2 pays at the end of its grace, then twice on one day.
Loan 3 is passed on in two parts, 500.00 short, and repays nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.helpers import spark_frame

TS = dt.datetime(2025, 12, 31, 8, 30, 0, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


COMPANIES = [
    {"company_id": 1, "name": "Norrvik Savings", "role": "LENDER"},
    {"company_id": 2, "name": "Tallow and Finch", "role": "BORROWER"},
    {"company_id": 3, "name": "Quayside Agents", "role": "INTERMEDIARY"},
]


def _loan(i, principal, rate, start, months, ref):
    return {"loan_id": i, "lender_company_id": 1, "borrower_company_id": 2, "intermediary_company_id": 3,
            "principal_amount": D(principal), "interest_rate_annual": D(rate), "start_date": d(start),
            "term_months": months, "status": "ACTIVE", "external_ref": ref}


LOANS = [
    _loan(1, "24000.00", "0.0900", "2025-09-20", 12, "NV/24-9"),
    _loan(2, "6000.00", "0.1500", "2025-10-10", 6, "NV/6-15"),
    _loan(3, "36000.00", "0.0600", "2025-11-01", 18, None),
]


def _due(i, loan, day, principal, interest, grace):
    return {"schedule_id": i, "loan_id": loan, "due_date": d(day), "expected_principal_due": D(principal),
            "expected_interest_due": D(interest), "grace_days": grace}


SCHEDULE = [
    _due(31, 1, "2025-10-20", "2000.00", "180.00", 7),
    _due(32, 1, "2025-11-20", "2000.00", "165.00", 7),
    _due(33, 1, "2025-12-20", "2000.00", "150.00", 7),
    _due(41, 2, "2025-11-10", "1000.00", "75.00", 3),
    _due(42, 2, "2025-12-10", "1000.00", "62.50", 3),
    _due(51, 3, "2025-12-01", "2000.00", "180.00", 10),
]


def _txn(i, loan, day, kind, frm, to, amount, ref):
    return {"txn_id": i, "loan_id": loan, "txn_date": d(day), "txn_type": kind, "from_company_id": frm,
            "to_company_id": to, "amount": D(amount), "external_ref": ref, "notes": None, "created_at": TS}


TRANSACTIONS = [
    _txn(101, 1, "2025-09-20", "DISBURSEMENT", 1, 2, "24000.00", "out 1"),
    _txn(102, 1, "2025-09-22", "PASS_THROUGH", 2, 3, "24000.00", "on 1"),
    _txn(103, 2, "2025-10-10", "DISBURSEMENT", 1, 2, "6000.00", "out 2"),
    _txn(104, 2, "2025-10-11", "PASS_THROUGH", 2, 3, "6100.00", "on 2"),
    _txn(105, 1, "2025-10-20", "REPAYMENT", 3, 1, "2180.00", "back 1a"),
    _txn(106, 3, "2025-11-01", "DISBURSEMENT", 1, 2, "36000.00", None),
    _txn(107, 3, "2025-11-03", "PASS_THROUGH", 2, 3, "30000.00", None),
    _txn(108, 2, "2025-11-13", "REPAYMENT", 3, 1, "1075.00", "back 2a"),
    _txn(109, 3, "2025-11-20", "PASS_THROUGH", 2, 3, "5500.00", None),
    _txn(110, 1, "2025-11-20", "REPAYMENT", 3, 1, "2100.00", "back 1b"),
    _txn(111, 2, "2025-12-10", "REPAYMENT", 3, 1, "1062.50", "back 2b"),
    _txn(112, 2, "2025-12-10", "REPAYMENT", 3, 1, "1062.50", "back 2b again"),
    _txn(113, 1, "2025-12-30", "REPAYMENT", 3, 1, "2150.00", "back 1c"),
    _txn(114, 1, "2026-01-01", "PENALTY", 3, 1, "40.00", "late 1c"),
]


def _acc(i, loan, month, opening, interest, closing):
    return {"accrual_id": i, "loan_id": loan, "accrual_month": d(month), "opening_principal": D(opening),
            "interest_accrued": D(interest), "penalty_accrued": D("0.00"), "closing_principal": D(closing)}


ACCRUALS = [
    _acc(61, 1, "2025-11-01", "22000.00", "165.00", "20000.00"),
    _acc(62, 1, "2025-12-01", "20000.00", "156.25", "18000.00"),
    _acc(63, 2, "2025-11-01", "6000.00", "75.50", "5000.00"),
    _acc(64, 3, "2025-12-01", "36000.00", "180.00", "34000.00"),
]


def tables(spark, **overrides):
    """The ledger as DataFrames, with any table's rows replaced by ``overrides``."""
    rows = {"companies": COMPANIES, "loans": LOANS, "loan_schedule": SCHEDULE,
            "loan_transactions": TRANSACTIONS, "accruals_monthly": ACCRUALS, "audit_findings": []}
    rows.update(overrides)
    return {name: spark_frame(spark, r, name) for name, r in rows.items()}
