"""Closing the books as a whole, and views that follow their tables."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from lendaudit.operators import reports, rules
from lendaudit.plans import books, jobs, storage, views
from lendaudit.sources import read_table
from lendaudit.sources.schemas import STORED_TABLES
from tests import seed
from tests.helpers import rows_of, spark_frame
from tests.test_strict_posting import posting

RUN = "2026-07-15 00:00:00"
JULY = ("2026-07-01", "2026-07-01", "2026-07-14", RUN)


def test_close_adds_findings_of_the_posted_rows(spark, scratch_dir):
    due = [*seed.SCHEDULE, seed._due(90, 1, "2026-07-10", "2000.00", "15.00", 5)]
    opened = books.Books(spark, scratch_dir, seed.tables(spark, loan_schedule=due))
    rows = [posting(1, "a", txn_date=seed.d("2026-07-10"), amount="2000.00"), posting(1, "a", txn_date=seed.d("2026-07-10"), amount="2000.00"),
            posting(2, "a", amount="-5.00"), posting(3, "a", txn_type="disbursement", txn_date=seed.d("2026-07-02"), amount="70.00", loan_id=2)]
    feed = spark_frame(spark, rows, "postings")
    new = books.close_books(opened, feed, *JULY)
    assert sorted((r.loan_id, r.rule_code, str(r.delta_value)) for r in new.collect()) == [(1, "R002", "15.00"), (2, "R001", "70.00")]
    assert opened.table("loan_transactions").count() == len(seed.TRANSACTIONS) + 2
    assert {r.seq: r.reason for r in opened.table("posting_log").collect()} == {1: None, 2: "Amount must be > 0", 3: None}
    assert opened.table("accruals_monthly").filter("accrual_month = '2026-07-01'").count() == 3
    assert len(glob.glob(f"{scratch_dir}/runs/*/reports/*.csv/_SUCCESS")) == 4
    # The same feed again: nothing is posted twice, and the findings are replaced.
    again = books.close_books(opened, feed, *JULY)
    assert rows_of(again) == rows_of(new)
    assert opened.table("loan_transactions").count() == len(seed.TRANSACTIONS) + 2
    assert opened.table("audit_findings").count() == 2


@pytest.mark.parametrize("stage", ["monthly_accrual_close", "audit_run", "write_reports"])
def test_a_failed_stage_changes_no_table(spark, scratch_dir, monkeypatch, stage):
    opened = books.Books(spark, scratch_dir, seed.tables(spark))
    feed = spark_frame(spark, [posting(1, "a")], "postings")
    books.close_books(opened, feed, *JULY)
    names = [*STORED_TABLES, "posting_log"]
    before = {name: rows_of(opened.table(name)) for name in names}

    def fail(*args):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(jobs, stage, fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        books.close_books(opened, spark_frame(spark, [posting(5, "b")], "postings"), *JULY)
    assert {name: rows_of(opened.table(name)) for name in names} == before


def test_quiet_closed_loans_are_archived_once(spark, small_folder, scratch_dir):
    extracts = {name: read_table(spark, small_folder, name) for name in STORED_TABLES}
    opened = books.Books(spark, scratch_dir, extracts)
    names = ["loans", "loan_schedule", "loan_transactions", "accruals_monthly", "audit_findings"]
    before = {name: rows_of(extracts[name]) for name in names}
    found = {r.loan_id: r for r in books.archive_closed_loans(opened, "2025-06-30").collect()}
    closed = {r.loan_id for r in extracts["loans"].filter("upper(trim(status)) = 'CLOSED'").collect()}
    busy = {r.loan_id for r in extracts["loan_schedule"].filter("due_date > '2025-06-30'").collect()} | {
        r.loan_id for r in extracts["loan_transactions"].filter("txn_date > '2025-06-30'").collect()}
    assert found and set(found) == closed - busy
    for name in names:
        kept, moved = opened.table(name), opened.table(f"archived_{name}")
        assert sorted(rows_of(kept) + rows_of(moved), key=repr) == before[name]
        assert not {r.loan_id for r in kept.collect()} & set(found) and {r.loan_id for r in moved.collect()} <= set(found)
    assert sum(r.ledger_rows for r in found.values()) == opened.table("archived_loan_transactions").select("txn_id").distinct().count()
    archive = rows_of(opened.table("archived_loans"))
    assert books.archive_closed_loans(opened, "2025-06-30").count() == 0
    assert rows_of(opened.table("archived_loans")) == archive


def test_views_equal_the_reports_and_follow_the_audit(spark, small_folder, scratch_dir):
    names = ["loans", "loan_schedule", "loan_transactions", "accruals_monthly", "audit_findings"]
    defined = views.define_views(spark, "ledger_views", f"{scratch_dir}/db", {n: f"{small_folder}/{n}.parquet" for n in names})
    assert defined == [f"ledger_views.{v}" for v in ("vw_findings", "vw_loan_cashflow_summary", "vw_schedule_vs_paid", "vw_late_repayments")]
    loans, sched, txns, acc, found = (read_table(spark, small_folder, n) for n in names)
    same = {"vw_findings": reports.findings_report(found, loans), "vw_loan_cashflow_summary": reports.cashflow_summary(loans, txns),
            "vw_schedule_vs_paid": reports.schedule_vs_paid(sched, loans, txns), "vw_late_repayments": reports.late_repayments(txns, loans, sched)}
    for name, report in same.items():
        view = spark.table(f"ledger_views.{name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in report.schema]
        assert rows_of(view) == rows_of(report)
    table = jobs.audit_run(spark, loans, sched, txns, acc, found, f"{scratch_dir}/f", "2025-10-01", "2026-01-31", "2026-07-01 00:00:00")
    views.show_snapshot(spark, "ledger_views", "audit_findings", storage.current_snapshot(spark, f"{scratch_dir}/f"))
    new = "created_at = timestamp '2026-07-01 00:00:00'"
    want = table.filter(new).groupBy("rule_code").count()
    got = spark.sql(f"SELECT rule_code, count(*) AS count FROM ledger_views.vw_findings JOIN ledger_views.vw_loan_cashflow_summary USING (loan_id) "
                    f"WHERE {new} GROUP BY rule_code")
    known = table.filter(new).join(loans, "loan_id", "left_semi").groupBy("rule_code").count()
    assert rows_of(got) == rows_of(known) and want.count() >= 4
    sizes = {r.view_name: (r.row_count, r.loans) for r in views.view_sizes(spark, defined).collect()}
    assert sizes["vw_findings"] == (table.join(loans, "loan_id", "left_semi").count(),
                                    table.join(loans, "loan_id", "left_semi").select("loan_id").distinct().count())


def test_rules_see_the_whole_window(spark, small_folder):
    loans, sched, txns, acc = (read_table(spark, small_folder, n) for n in ["loans", "loan_schedule", "loan_transactions", "accruals_monthly"])
    both = rules.all_rules(loans, sched, txns, acc, "2025-10-01", "2026-01-31", sources=True)
    assert both.filter("rule_code = 'R004'").filter(F.col("source_amount").isNull()).count() == 0
