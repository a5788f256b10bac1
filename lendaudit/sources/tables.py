"""Reading the ledger tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendaudit.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder/name.parquet`` with its declared schema.

    The schema is never inferred, so a file written with wider or narrower
    types is cast on read by the Parquet reader, and a missing column reads as
    null.
    """
    return spark.read.schema(TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass
class LedgerTables:
    """The stored tables of one ledger, as lazily read DataFrames."""

    companies: DataFrame
    loans: DataFrame
    loan_schedule: DataFrame
    loan_transactions: DataFrame
    accruals_monthly: DataFrame
    audit_findings: DataFrame
    postings: DataFrame
    manual_entries: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "companies": self.companies,
            "loans": self.loans,
            "loan_schedule": self.loan_schedule,
            "loan_transactions": self.loan_transactions,
            "accruals_monthly": self.accruals_monthly,
            "audit_findings": self.audit_findings,
            "postings": self.postings,
            "manual_entries": self.manual_entries,
        }


def load_tables(spark: SparkSession, folder: str) -> LedgerTables:
    """Lazily read every table of a ledger folder."""
    return LedgerTables(**{name: read_table(spark, folder, name) for name in TABLES})
