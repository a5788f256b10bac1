"""The investigation reports as views in the session's catalog, for users who work in SQL.

The ledger's tables are registered under their own names, each with the folder
that holds its current snapshot.  The views are stored as SQL over those names,
so they are bound to the snapshots when they are read: after ``show_snapshot``
has moved a table to a new snapshot, every view shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.sources.schemas import TABLES

# Copies of a ledger row share its id, so the columns in use tell distinct rows apart.
_REPAYMENTS = """SELECT DISTINCT txn_id, loan_id, txn_date, amount FROM loan_transactions
                 WHERE upper(trim(txn_type)) = 'REPAYMENT'"""

VIEWS = {
    "vw_findings": """
        SELECT finding_id, external_ref, loan_id, rule_code, severity, expected_value, actual_value, delta_value, details, created_at
        FROM audit_findings JOIN (SELECT loan_id, external_ref FROM loans) USING (loan_id)""",
    "vw_loan_cashflow_summary": """
        WITH totals AS (
          SELECT loan_id, sum(amount) FILTER (WHERE kind = 'DISBURSEMENT') AS disbursed,
                 sum(amount) FILTER (WHERE kind = 'PASS_THROUGH') AS passed_through,
                 sum(amount) FILTER (WHERE kind = 'REPAYMENT') AS repaid, sum(amount) FILTER (WHERE kind = 'PENALTY') AS penalties
          FROM (SELECT DISTINCT txn_id, loan_id, upper(trim(txn_type)) AS kind, amount FROM loan_transactions)
          GROUP BY loan_id)
        SELECT loan_id, external_ref, CAST(coalesce(disbursed, 0) AS DECIMAL(24,2)) AS total_disbursed,
               CAST(coalesce(passed_through, 0) AS DECIMAL(24,2)) AS total_passed_through,
               CAST(coalesce(repaid, 0) AS DECIMAL(24,2)) AS total_repaid, CAST(coalesce(penalties, 0) AS DECIMAL(24,2)) AS total_penalties
        FROM loans LEFT JOIN totals USING (loan_id)""",
    "vw_schedule_vs_paid": f"""
        WITH daily AS (SELECT loan_id, txn_date AS due_date, sum(amount) AS paid FROM ({_REPAYMENTS}) GROUP BY ALL),
             due AS (SELECT loan_id, due_date, expected_principal_due + expected_interest_due AS expected_due FROM loan_schedule)
        SELECT loan_id, external_ref, due_date, expected_due, CAST(coalesce(sum(paid), 0) AS DECIMAL(24,2)) AS actual_paid
        FROM due JOIN (SELECT loan_id, external_ref FROM loans) USING (loan_id) LEFT JOIN daily USING (loan_id, due_date)
        GROUP BY loan_id, external_ref, due_date, expected_due""",
    "vw_late_repayments": f"""
        WITH due AS (SELECT loan_id, external_ref, due_date, grace_days FROM loan_schedule
                     JOIN (SELECT loan_id, external_ref FROM loans) USING (loan_id))
        SELECT loan_id, external_ref, due_date, grace_days, txn_date AS repayment_date,
               datediff(txn_date, due_date) AS days_after_due, amount
        FROM ({_REPAYMENTS}) JOIN due USING (loan_id)
        WHERE due_date <= txn_date AND date_add(due_date, grace_days) < txn_date""",
}


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def define_views(spark: SparkSession, database: str, home: str, tables: dict[str, str]) -> list[str]:
    """Register ``tables`` (name to path) and the four views in a new ``database``; return the views' full names.

    ``home`` is the database's own folder; nothing is copied into it.
    """
    spark.sql(f"CREATE DATABASE `{database}` LOCATION {_quoted(home)}")
    for name, path in tables.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name].fields)
        spark.sql(f"CREATE TABLE `{database}`.{name} ({columns}) USING parquet LOCATION {_quoted(path)}")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)  # the views' table names are looked up here from now on
    try:
        for name, text in VIEWS.items():
            spark.sql(f"CREATE VIEW {name} AS {text}")
    finally:
        spark.catalog.setCurrentDatabase(before)
    return [f"{database}.{name}" for name in VIEWS]


def show_snapshot(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Let ``table``, and every view over it, show the snapshot in ``path`` from now on."""
    spark.sql(f"ALTER TABLE `{database}`.{table} SET LOCATION {_quoted(path)}")
    spark.catalog.refreshTable(f"`{database}`.{table}")


def view_sizes(spark: SparkSession, views: list[str]) -> DataFrame:
    """Rows and distinct loans of each view: ``view_name, row_count, loans``."""
    sizes = None
    for view in views:
        # Counted per loan first, so that no task holds a set of all loans.
        part = (spark.table(view).groupBy("loan_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count("loan_id").alias("loans"))
                .select(F.lit(view.split(".")[-1]).alias("view_name"), "row_count", "loans"))
        sizes = part if sizes is None else sizes.unionByName(part)
    return sizes
