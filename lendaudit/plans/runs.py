"""Writing jobs and streams over a ledger folder, each a function of ``(spark, folder)``.

Their tables, reports and stream checkpoints go below the shared folder the
session names in ``spark.checkpoint.dir``, in a new folder per call, so that
every call starts from the raw extracts in ``folder``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendaudit.plans import defaults as D
from lendaudit.plans import books, jobs, storage, views
from lendaudit.session import checkpoint_root
from lendaudit.sources import read_table
from lendaudit.sources.schemas import LOAN_TRANSACTIONS, POSTINGS, STORED_TABLES
from lendaudit.streaming import ledger_streams, posting_stream as posting


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one call of a job, on the shared checkpoint storage."""
    return f"{checkpoint_root(spark).rstrip('/')}/lendaudit/{job}/{uuid.uuid4().hex}"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns, acc, f = _t(spark, folder, "loans", "loan_schedule", "loan_transactions",
                                    "accruals_monthly", "audit_findings")
    root = work_folder(spark, "audit_run")
    return jobs.audit_run(spark, loans, sched, txns, acc, f, f"{root}/audit_findings",
                          D.AUDIT_START, D.AUDIT_END, D.AUDIT_RUN_TS)


def audit_export_reports(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns, acc, f = _t(spark, folder, "loans", "loan_schedule", "loan_transactions",
                                    "accruals_monthly", "audit_findings")
    root = work_folder(spark, "audit_export_reports")
    return jobs.audit_export_reports(spark, loans, sched, txns, acc, f, f"{root}/audit_findings",
                                     f"{root}/reports", D.AUDIT_START, D.AUDIT_END, D.AUDIT_RUN_TS)


def incremental_audit(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns, acc = _t(spark, folder, "loans", "loan_schedule", "loan_transactions",
                                 "accruals_monthly")
    return jobs.incremental_audit(loans, sched, txns, acc, D.AUDIT_START, D.AUDIT_END, D.INCREMENTAL_SINCE)


def monthly_accrual_close(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, acc = _t(spark, folder, "loans", "loan_schedule", "accruals_monthly")
    root = work_folder(spark, "monthly_accrual_close")
    return jobs.monthly_accrual_close(spark, loans, sched, acc, f"{root}/accruals_monthly", D.ACCRUAL_DATE)


def accrual_backfill(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, acc = _t(spark, folder, "loans", "loan_schedule", "accruals_monthly")
    root = work_folder(spark, "accrual_backfill")
    return jobs.accrual_backfill(spark, loans, sched, acc, f"{root}/accruals_monthly",
                                 D.RANGE_FIRST, D.RANGE_LAST)


def posting_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    feed, loans, comp, txns = _t(spark, folder, "postings", "loans", "companies", "loan_transactions")
    root = work_folder(spark, "posting_batch_load")
    return jobs.posting_batch_load(spark, feed, loans, comp, txns, root, D.POSTING_RUN_TS)


def posting_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    feed, loans, comp, txns = _t(spark, folder, "postings", "loans", "companies", "loan_transactions")
    return jobs.strict_load(spark, feed, loans, comp, txns, work_folder(spark, "posting_strict_load"), D.POSTING_RUN_TS)


def raw_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.raw_extract_load(spark, folder, work_folder(spark, "raw_extract_load"))


def load_enforced_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: read_table(spark, folder, name) for name in STORED_TABLES}
    return jobs.load_enforced(tables, work_folder(spark, "load_enforced_tables"))


def ledger_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    root = work_folder(spark, "ledger_month_partitions")
    return jobs.ledger_month_partitions(spark, txns, f"{root}/loan_transactions")


def merge_duplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    comp, loans, txns = _t(spark, folder, "companies", "loans", "loan_transactions")
    return jobs.merge_companies(comp, loans, txns, work_folder(spark, "merge_duplicate_companies"))


def investigation_views(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "investigation_views")
    names = ["loans", "loan_schedule", "loan_transactions", "accruals_monthly", "audit_findings"]
    database = f"lendaudit_{uuid.uuid4().hex}"
    defined = views.define_views(spark, database, f"{root}/database", {n: f"{folder}/{n}.parquet" for n in names})
    loans, sched, txns, acc, f = _t(spark, folder, *names)
    jobs.audit_run(spark, loans, sched, txns, acc, f, f"{root}/audit_findings", D.AUDIT_START, D.AUDIT_END, D.AUDIT_RUN_TS)
    views.show_snapshot(spark, database, "audit_findings", storage.current_snapshot(spark, f"{root}/audit_findings"))
    return views.view_sizes(spark, defined)


def books_close_run(spark: SparkSession, folder: str) -> DataFrame:
    extracts = {name: read_table(spark, folder, name) for name in STORED_TABLES}
    opened = books.Books(spark, work_folder(spark, "books_close_run"), extracts)
    return books.close_books(opened, read_table(spark, folder, "postings"), D.CLOSE_MONTH, D.CLOSE_START, D.CLOSE_END, D.POSTING_RUN_TS)


def archive_closed_loans(spark: SparkSession, folder: str) -> DataFrame:
    extracts = {name: read_table(spark, folder, name) for name in STORED_TABLES}
    return books.archive_closed_loans(books.Books(spark, work_folder(spark, "archive_closed_loans"), extracts), D.ARCHIVE_CUT)


def manual_entry_matching(spark: SparkSession, folder: str) -> DataFrame:
    entries, txns = _t(spark, folder, "manual_entries", "loan_transactions")
    return jobs.match_entries(entries, txns, work_folder(spark, "manual_entry_matching"))


def company_statements(spark: SparkSession, folder: str) -> DataFrame:
    (txns,) = _t(spark, folder, "loan_transactions")
    return jobs.company_statements(txns, work_folder(spark, "company_statements"))


def _table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int = 200) -> DataFrame:
    """A table of ``folder``, one file or a folder of files, read as a file stream."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    path = f"{folder}/{name}.parquet"
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def posting_stream(spark: SparkSession, folder: str) -> DataFrame:
    feed, loans, comp, txns = _t(spark, folder, "postings", "loans", "companies", "loan_transactions")
    root = work_folder(spark, "posting_stream")
    posting.posting_stream(spark, _table_stream(spark, folder, "postings", POSTINGS), loans, comp, txns,
                           root, D.POSTING_RUN_TS)
    return posting.stream_outcomes(spark, feed, root)


def _running(spark: SparkSession, folder: str, figure: ledger_streams.RunningFigure, job: str) -> DataFrame:
    stream = _table_stream(spark, folder, "loan_transactions", LOAN_TRANSACTIONS)
    return ledger_streams.run_figure(stream, figure, work_folder(spark, job))


def stream_cashflow_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ledger_streams.CASHFLOW_TOTALS, "stream_cashflow_totals")


def stream_duplicate_repayment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _running(spark, folder, ledger_streams.DUPLICATE_REPAYMENTS, "stream_duplicate_repayment_alerts")


def stream_intermediary_daily_inflow(spark: SparkSession, folder: str) -> DataFrame:
    found = _running(spark, folder, ledger_streams.INTERMEDIARY_DAILY_INFLOW, "stream_intermediary_daily_inflow")
    return found.withColumnRenamed("total", "amount")


def stream_late_penalty_watch(spark: SparkSession, folder: str) -> DataFrame:
    (sched,) = _t(spark, folder, "loan_schedule")
    stream = _table_stream(spark, folder, "loan_transactions", LOAN_TRANSACTIONS)
    return ledger_streams.late_penalty_watch(spark, stream, sched, work_folder(spark, "stream_late_penalty_watch"))
