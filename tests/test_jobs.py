"""Writing jobs: snapshots, reruns, CSV reports, month partitions."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendaudit.operators.ids import assign_ids
from lendaudit.plans import defaults as D
from lendaudit.plans import jobs, storage
from lendaudit.sources import read_table
from tests import seed
from tests.helpers import rows_of


def _tables(spark, folder):
    return [read_table(spark, folder, n) for n in
            ["loans", "loan_schedule", "loan_transactions", "accruals_monthly", "audit_findings"]]


def test_audit_rerun_replaces_its_findings(spark, small_folder, scratch_dir):
    loans, sched, txns, acc, found = _tables(spark, small_folder)
    root = f"{scratch_dir}/findings"
    first = jobs.audit_run(spark, loans, sched, txns, acc, found, root, D.AUDIT_START, D.AUDIT_END, D.AUDIT_RUN_TS)
    second = jobs.audit_run(spark, loans, sched, txns, acc, found, root, D.AUDIT_START, D.AUDIT_END, D.AUDIT_RUN_TS)
    assert rows_of(first.drop("finding_id")) == rows_of(second.drop("finding_id"))
    earlier_max = found.agg(F.max("finding_id")).first()[0]
    new = first.filter(F.col("created_at") == F.to_timestamp(F.lit("2026-07-01 00:00:00")))
    ids = sorted(r.finding_id for r in new.collect())
    assert ids == list(range(earlier_max + 1, earlier_max + 1 + len(ids)))
    by_rule = {r.rule_code: (r.lo, r.hi) for r in new.groupBy("rule_code").agg(
        F.min("finding_id").alias("lo"), F.max("finding_id").alias("hi")).collect()}
    codes = sorted(by_rule)
    assert all(by_rule[a][1] < by_rule[b][0] for a, b in zip(codes, codes[1:]))
    # The first snapshot stays readable after the second is written.
    assert storage.current_snapshot(spark, root).endswith("v000002")
    assert spark.read.parquet(storage.snapshot_path(root, 1)).count() == first.count()


def test_stopped_write_leaves_previous_snapshot_current(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    storage.write_snapshot(spark.range(3), root)
    os.makedirs(storage.snapshot_path(root, 2))  # a write that stopped before committing
    assert storage.current_snapshot(spark, root).endswith("v000001")
    assert storage.write_snapshot(spark.range(5), root).endswith("v000003")


def test_monthly_close_twice_is_once(spark, small_folder, scratch_dir):
    loans, sched, _, acc, _ = _tables(spark, small_folder)
    root = f"{scratch_dir}/acc"
    once = rows_of(jobs.monthly_accrual_close(spark, loans, sched, acc, root, D.ACCRUAL_DATE))
    twice = rows_of(jobs.monthly_accrual_close(spark, loans, sched, acc, root, D.ACCRUAL_DATE))
    assert once == twice


def test_export_reports(spark, scratch_dir):
    t = seed.tables(spark)
    out = f"{scratch_dir}/reports"
    counts = jobs.audit_export_reports(spark, t["loans"], t["loan_schedule"], t["loan_transactions"],
                                       t["accruals_monthly"], t["audit_findings"], f"{scratch_dir}/f", out,
                                       "2025-10-01", "2026-01-31", "2026-07-01 00:00:00")
    assert {r.report: r.row_count for r in counts.collect()} == {
        "audit_findings": 9, "cashflow_summary": 3, "schedule_vs_paid": 6, "late_repayments": 6}
    run = sorted(glob.glob(f"{out}/run-*"))[-1]
    lines = []
    for part in sorted(glob.glob(f"{run}/audit_findings.csv/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            lines.extend(list(csv.reader(fh))[1:])
    header = open(sorted(glob.glob(f"{run}/audit_findings.csv/part-*.csv"))[0], encoding="utf-8").readline()
    assert header.strip() == ("finding_id,external_ref,loan_id,rule_code,severity,expected_value,actual_value,"
                              "delta_value,details,created_at")
    assert [r[4] for r in lines] == ["HIGH"] * 5 + ["MEDIUM"] * 3 + ["LOW"]
    assert lines[0][8] == "Pass-through shortfall. Disbursed=36000.00, Passed=35500.00"
    assert lines[0][9] == "2026-07-01 00:00:00"
    r003 = [r for r in lines if r[3] == "R003"][0]
    assert r003[5:8] == ["", "", ""]
    raw = open(sorted(glob.glob(f"{run}/audit_findings.csv/part-*.csv"))[0], encoding="utf-8").read()
    assert '"Pass-through shortfall. Disbursed=36000.00, Passed=35500.00"' in raw


def test_empty_report_is_a_header(spark, scratch_dir):
    t = seed.tables(spark, loan_transactions=[])
    out = f"{scratch_dir}/reports"
    jobs.audit_export_reports(spark, t["loans"], t["loan_schedule"], t["loan_transactions"],
                              t["accruals_monthly"], t["audit_findings"], f"{scratch_dir}/f", out,
                              "2025-10-01", "2026-01-31", "2026-07-01 00:00:00")
    run = sorted(glob.glob(f"{out}/run-*"))[-1]
    parts = glob.glob(f"{run}/late_repayments.csv/part-*.csv")
    content = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert content.rstrip("\r\n") == "loan_id,external_ref,due_date,grace_days,repayment_date,days_after_due,amount"


def test_month_rewrite_touches_only_that_month(spark, small_folder, scratch_dir):
    txns = read_table(spark, small_folder, "loan_transactions")
    path = f"{scratch_dir}/ledger"
    report = rows_of(jobs.ledger_month_partitions(spark, txns, path))
    assert sum(r[1] for r in report) == txns.select("txn_id").distinct().count()
    months = sorted(os.listdir(path))
    before = {m: sorted(os.listdir(f"{path}/{m}")) for m in months if m.startswith("txn_month=")}
    target = "txn_month=2025-11-01"
    jobs.write_ledger_months(txns, path, months=["2025-11-01"])
    after = {m: sorted(os.listdir(f"{path}/{m}")) for m in months if m.startswith("txn_month=")}
    assert all(after[m] == before[m] for m in before if m != target)
    assert rows_of(jobs.month_partition_report(spark, path)) == report


def test_raw_load_reruns_to_the_same_tables(spark, small_folder, scratch_dir):
    first = rows_of(jobs.raw_extract_load(spark, small_folder, scratch_dir))
    second = rows_of(jobs.raw_extract_load(spark, small_folder, scratch_dir))
    assert first == second
    for table in ["loans", "loan_transactions"]:
        a = spark.read.parquet(storage.snapshot_path(f"{scratch_dir}/{table}", 1))
        b = spark.read.parquet(storage.current_snapshot(spark, f"{scratch_dir}/{table}"))
        assert rows_of(a) == rows_of(b)
    statuses = {r.status for r in spark.read.parquet(storage.current_snapshot(spark, f"{scratch_dir}/loans"))
                .select("status").distinct().collect()}
    assert statuses <= {"ACTIVE", "CLOSED", "DEFAULT"}


def test_repeated_name_is_reported_under_its_column(spark):
    rows = [dict(seed.COMPANIES[0]), dict(seed.COMPANIES[0], company_id=9)]
    found = jobs.violation_rows(seed.tables(spark, companies=rows)).filter("problem = 'UNIQUE'").collect()
    assert sorted(tuple(r) for r in found) == [("companies", 1, "name", "UNIQUE"), ("companies", 9, "name", "UNIQUE")]


def test_ids_of_a_large_table_are_distinct_and_in_order(spark):
    rows = spark.range(0, 120_000, 1, 7).select(F.pmod(F.xxhash64("id"), F.lit(1_000_003)).alias("k"), "id",
                                               F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    got = assign_ids(rows, "new_id", 500, order_by=["k", "id"], buckets=16)
    want = F.row_number().over(Window.orderBy("k", "id")) + 500
    assert got.withColumn("want", want).filter("want != new_id").count() == 0
    assert got.count() == 120_000


def test_postings_are_checked_once_for_both_outcomes(spark, small_folder, scratch_dir, monkeypatch):
    loans, _, txns, _, _ = _tables(spark, small_folder)
    feed, companies = read_table(spark, small_folder, "postings"), read_table(spark, small_folder, "companies")
    written = []
    monkeypatch.setattr(jobs, "commit_entries", lambda entries, *_: written.append(entries))
    jobs.post_batch(spark, feed, loans, companies, txns, scratch_dir, D.POSTING_RUN_TS, "one")
    assert written[0].inputFiles() == []  # both parts come from stored rows, not from the tables again
    assert {r.outcome for r in written[0].select("outcome").distinct().collect()} == {"ACCEPTED", "REJECTED"}
