"""Declared schemas, ENUM lists, text limits and keys of the ledger tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(7, 4)

COMPANIES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("role", T.StringType()),
])

LOANS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("lender_company_id", T.LongType()),
    T.StructField("borrower_company_id", T.LongType()),
    T.StructField("intermediary_company_id", T.LongType()),
    T.StructField("principal_amount", MONEY),
    T.StructField("interest_rate_annual", RATE),
    T.StructField("start_date", T.DateType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("external_ref", T.StringType()),
])

LOAN_SCHEDULE = T.StructType([
    T.StructField("schedule_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("expected_principal_due", MONEY),
    T.StructField("expected_interest_due", MONEY),
    T.StructField("grace_days", T.IntegerType()),
])

LOAN_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("from_company_id", T.LongType()),
    T.StructField("to_company_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("external_ref", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ACCRUALS_MONTHLY = T.StructType([
    T.StructField("accrual_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("accrual_month", T.DateType()),
    T.StructField("opening_principal", MONEY),
    T.StructField("interest_accrued", MONEY),
    T.StructField("penalty_accrued", MONEY),
    T.StructField("closing_principal", MONEY),
])

AUDIT_FINDINGS = T.StructType([
    T.StructField("finding_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("rule_code", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("expected_value", MONEY),
    T.StructField("actual_value", MONEY),
    T.StructField("delta_value", MONEY),
    T.StructField("details", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

POSTINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("from_company_id", T.LongType()),
    T.StructField("to_company_id", T.LongType()),
    T.StructField("amount", T.DecimalType(20, 4)),
    T.StructField("external_ref", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MANUAL_ENTRIES = T.StructType([LOAN_TRANSACTIONS[name] for name in (
    "txn_id", "loan_id", "txn_date", "txn_type", "from_company_id", "to_company_id", "amount", "created_at")])

# The stored tables, the incoming posting feed and the movements keyed by hand, by file name.
TABLES: dict[str, T.StructType] = {
    "companies": COMPANIES,
    "loans": LOANS,
    "loan_schedule": LOAN_SCHEDULE,
    "loan_transactions": LOAN_TRANSACTIONS,
    "accruals_monthly": ACCRUALS_MONTHLY,
    "audit_findings": AUDIT_FINDINGS,
    "postings": POSTINGS,
    "manual_entries": MANUAL_ENTRIES,
}

STORED_TABLES = ["companies", "loans", "loan_schedule", "loan_transactions",
                 "accruals_monthly", "audit_findings"]

# ENUM values in their declared order (the order MySQL sorts them by).
ROLES = ["LENDER", "BORROWER", "INTERMEDIARY"]
STATUSES = ["ACTIVE", "CLOSED", "DEFAULT"]
TXN_TYPES = ["DISBURSEMENT", "PASS_THROUGH", "REPAYMENT", "PENALTY", "ADJUSTMENT"]
SEVERITIES = ["LOW", "MEDIUM", "HIGH"]

# ENUM columns per table and their allowed values.
ENUM_COLUMNS: dict[str, dict[str, list[str]]] = {
    "companies": {"role": ROLES},
    "loans": {"status": STATUSES},
    "loan_transactions": {"txn_type": TXN_TYPES},
    "audit_findings": {"severity": SEVERITIES},
}

# Declared maximum text lengths, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "companies": {"name": 100},
    "loans": {"external_ref": 50},
    "loan_transactions": {"external_ref": 80, "notes": 255},
    "audit_findings": {"rule_code": 10, "details": 500},
}

# Columns that may hold null; every other column of a stored table is NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "companies": set(),
    "loans": {"external_ref"},
    "loan_schedule": set(),
    "loan_transactions": {"external_ref", "notes"},
    "accruals_monthly": set(),
    "audit_findings": {"expected_value", "actual_value", "delta_value"},
}

# Primary key (the first column) and the declared unique keys of each table.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "companies": [["company_id"], ["name"]],
    "loans": [["loan_id"], ["external_ref"]],
    "loan_schedule": [["schedule_id"], ["loan_id", "due_date"]],
    "loan_transactions": [["txn_id"], ["loan_id", "txn_type", "external_ref"]],
    "accruals_monthly": [["accrual_id"], ["loan_id", "accrual_month"]],
    "audit_findings": [["finding_id"]],
}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("loans", "lender_company_id", "companies", "company_id"),
    ("loans", "borrower_company_id", "companies", "company_id"),
    ("loans", "intermediary_company_id", "companies", "company_id"),
    ("loan_schedule", "loan_id", "loans", "loan_id"),
    ("loan_transactions", "loan_id", "loans", "loan_id"),
    ("loan_transactions", "from_company_id", "companies", "company_id"),
    ("loan_transactions", "to_company_id", "companies", "company_id"),
    ("accruals_monthly", "loan_id", "loans", "loan_id"),
    ("audit_findings", "loan_id", "loans", "loan_id"),
]


def first_column(table: str) -> str:
    """The surrogate primary key of a table: its first declared column."""
    return TABLES[table].fields[0].name
