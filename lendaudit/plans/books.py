"""Closing the books: posting, accrual, audit and reports in one run that takes effect as a whole.

Every stage writes to the run's own folder.  At its end the run adds one
release: a small table that names, for each table of the books, the folders
that hold its rows.  Readers open the newest complete release, so they see all
of a run's tables or none, and a run that fails leaves the books as they were.

The ledger is never rewritten: a release adds the folder of the newly posted rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.functions import canon, date_lit, timestamp_lit
from lendaudit.operators.ledger import LEDGER_COLUMNS
from lendaudit.operators.rules import FINDING_COLUMNS
from lendaudit.plans import jobs, storage

Day = str | dt.date
_RELEASE = "table_name string, folder string, adds boolean"
POSTING_LOG = "posting_log"


@dataclass
class Books:
    """The tables of a ledger as of its newest release.

    ``extracts`` are the tables from which the books were opened; they hold
    the rows of every table that no run has replaced.
    """

    spark: SparkSession
    root: str
    extracts: dict[str, DataFrame]

    def release(self) -> list[tuple[str, str, bool]]:
        """Table, folder and whether it adds to the rows before it, for each folder of the newest release."""
        current = storage.read_current(self.spark, f"{self.root}/releases")
        return [] if current is None else sorted(tuple(r) for r in current.collect())

    def table(self, name: str) -> DataFrame | None:
        """The current rows of a table; None if it has neither an extract nor a folder."""
        rows = self.extracts.get(name)
        for table, folder, adds in sorted(self.release(), key=lambda entry: entry[2]):
            if table == name:
                part = self.spark.read.parquet(folder)
                rows = part if rows is None or not adds else rows.unionByName(part)
        return rows

    def publish(self, replaced: dict[str, str], added: dict[str, str]) -> None:
        """Make a run's folders part of the books, all in one write."""
        kept = [entry for entry in self.release() if entry[0] not in replaced]
        new = [(name, folder, False) for name, folder in replaced.items()] + [(name, folder, True) for name, folder in added.items()]
        storage.write_snapshot(self.spark.createDataFrame(kept + new, _RELEASE).coalesce(1), f"{self.root}/releases")


def close_books(books: Books, feed: DataFrame, month: Day, start: Day, end: Day, run_ts: str) -> DataFrame:
    """Post the feed, accrue the month, audit the window and write the reports; then publish it all.

    Each stage reads what the earlier ones wrote.  Postings that an earlier run
    has handled are skipped.  Reports are CSV folders in the run's ``reports``.
    Returns the findings that this run added, with the columns of the audit rules.
    """
    spark, run = books.spark, storage.next_run_folder(books.spark, f"{books.root}/runs")
    loans, schedule = books.table("loans"), books.table("loan_schedule")

    handled = books.table(POSTING_LOG)
    fresh = feed if handled is None else feed.join(handled.select("seq").distinct(), "seq", "left_anti")
    ledger = books.table("loan_transactions").select(*LEDGER_COLUMNS)
    jobs.post_batch(spark, fresh, loans, books.table("companies"), ledger, f"{run}/posting", run_ts, "close")
    log = jobs.posting_log(spark, f"{run}/posting")
    added = {}
    if log is not None:
        posted, outcomes = f"{run}/loan_transactions", f"{run}/{POSTING_LOG}"
        log.filter("outcome = 'ACCEPTED'").select(*LEDGER_COLUMNS).write.parquet(posted)
        log.select("seq", "outcome", "reason").write.parquet(outcomes)
        added = {"loan_transactions": posted, POSTING_LOG: outcomes}
        ledger = ledger.unionByName(spark.read.parquet(posted))

    accruals = jobs.monthly_accrual_close(spark, loans, schedule, books.table("accruals_monthly"), f"{run}/accruals_monthly", month)
    findings = jobs.audit_run(spark, loans, schedule, ledger, accruals, books.table("audit_findings"), f"{run}/audit_findings",
                              start, end, run_ts)
    jobs.write_reports(findings, loans, schedule, ledger, f"{run}/reports")
    books.publish({name: storage.current_snapshot(spark, f"{run}/{name}") for name in ("accruals_monthly", "audit_findings")}, added)
    return findings.filter(F.col("created_at") == timestamp_lit(run_ts)).select(*FINDING_COLUMNS)


ARCHIVED_TABLES = {"loan_schedule": "schedule_rows", "loan_transactions": "ledger_rows", "accruals_monthly": "accrual_rows",
                   "audit_findings": "finding_rows"}


def archive_closed_loans(books: Books, cut: Day) -> DataFrame:
    """Move closed loans without any movement or instalment after ``cut``, and all their rows, to archive tables.

    The archive tables are named ``archived_TABLE``.  All ten tables change in
    one release, so a failed run changes none.  Returns one row per loan
    archived by this run, with the number of its rows in each table.
    """
    spark, run = books.spark, storage.next_run_folder(books.spark, f"{books.root}/runs")
    tables = {name: books.table(name) for name in ("loans", *ARCHIVED_TABLES)}
    moving = (tables["loan_schedule"].filter(F.col("due_date") > date_lit(cut)).select("loan_id")
              .unionByName(tables["loan_transactions"].filter(F.col("txn_date") > date_lit(cut)).select("loan_id")).distinct())
    quiet = (tables["loans"].filter(canon("status") == "CLOSED").select("loan_id").distinct()
             .join(moving, "loan_id", "left_anti").checkpoint())
    replaced, added, report = {}, {}, quiet
    for name, rows in tables.items():
        replaced[name], added[f"archived_{name}"] = f"{run}/{name}", f"{run}/archived_{name}"
        rows.join(quiet, "loan_id", "left_anti").select(*rows.columns).write.parquet(replaced[name])
        rows.join(quiet, "loan_id", "left_semi").select(*rows.columns).write.parquet(added[f"archived_{name}"])
        if name in ARCHIVED_TABLES:
            moved = spark.read.parquet(added[f"archived_{name}"])
            if name == "loan_transactions":  # copies of a row count once
                moved = moved.select("loan_id", "txn_id").distinct()
            counts = moved.groupBy("loan_id").agg(F.count(F.lit(1)).alias(ARCHIVED_TABLES[name]))
            report = report.join(counts, "loan_id", "left")
    books.publish(replaced, added)
    return report.select("loan_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ARCHIVED_TABLES.values()])
