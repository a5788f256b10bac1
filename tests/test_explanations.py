"""Repayments matched to instalments, findings traced to ledger rows, and restated audits."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from lendaudit.operators import allocation, evidence, rules
from lendaudit.plans import defaults, queries
from lendaudit.sources import read_table
from tests import seed
from tests.conftest import data_root
from tests.helpers import norm, rows_of

WINDOW = ("2025-10-01", "2026-01-31")


def pay_in_order(schedule, txns):
    """Pay one instalment after another from one repayment after another."""
    out = []
    for loan in {t["loan_id"] for t in txns}:
        due = sorted((s["due_date"], s["schedule_id"], s["expected_principal_due"] + s["expected_interest_due"])
                     for s in schedule if s["loan_id"] == loan)
        due = [d for d in due if d[2] > 0]
        open_now = due.pop(0) if due else None
        for t in sorted(txns, key=lambda t: (t["txn_date"], t["txn_id"])):
            left = t["amount"] if t["loan_id"] == loan and t["txn_type"].strip().upper() == "REPAYMENT" else 0
            while left > 0:
                part = min(left, open_now[2]) if open_now else left
                day, key = open_now[:2] if open_now else (None, None)
                out.append((t["txn_id"], key, loan, t["txn_date"], day, part))
                left -= part
                if open_now:
                    open_now = (*open_now[:2], open_now[2] - part) if open_now[2] > part else due.pop(0) if due else None
    return sorted((tuple(norm(v) for v in r) for r in out), key=repr)


def test_allocation_equals_paying_in_order(spark):
    rng = random.Random(2)
    schedule = [seed._due(i, rng.randint(1, 4), f"2025-1{rng.randint(0, 2)}-{rng.randint(10, 28)}", rng.choice(["0.00", "100.00", "70.01"]),
                          rng.choice(["0.00", "5.00"]), 5) for i in range(60)]
    txns = [seed._txn(i, rng.randint(1, 5), f"2025-1{rng.randint(0, 2)}-1{rng.randint(0, 3)}", rng.choice([" repayment", "REPAYMENT", "PENALTY"]),
                      3, 1, rng.choice(["105.00", "70.01", "0.01", "250.00", "-3.00", "0.00"]), None) for i in range(80)]
    t = seed.tables(spark, loan_schedule=schedule, loan_transactions=txns + txns[:9])
    got = rows_of(allocation.repayment_allocation(t["loan_schedule"], t["loan_transactions"]))
    assert got == pay_in_order(schedule, txns)
    assert sum(r[1] is None for r in got) > 3


def test_allocations_add_up(spark, small_folder):
    got = queries.repayment_allocation(spark, small_folder)
    paid = (read_table(spark, small_folder, "loan_transactions").dropDuplicates(["txn_id"])
            .filter("upper(trim(txn_type)) = 'REPAYMENT' AND amount > 0").select("txn_id", "amount"))
    totals = got.groupBy("txn_id").agg(F.sum("allocated").alias("total"))
    assert totals.join(paid, "txn_id", "full").filter("total IS DISTINCT FROM amount").count() == 0


def test_evidence_of_the_worked_ledger(spark):
    t = seed.tables(spark)
    got = evidence.finding_evidence(t["loans"], t["loan_schedule"], t["loan_transactions"], t["accruals_monthly"], *WINDOW)
    ids = {}
    for r in got.collect():
        ids.setdefault((r.loan_id, r.rule_code, r.details.split(". ")[0]), []).append(r.txn_id)
    ids = {k: sorted(v, key=str) for k, v in ids.items()}
    assert ids[3, "R001", "Pass-through shortfall"] == [106, 107, 109]
    assert ids[1, "R002", "Repayment shortfall on 2025-11-20"] == [110]
    assert ids[1, "R002", "Repayment shortfall on 2025-12-20"] == [None]
    assert ids[2, "R004", "Duplicate repayment detected on 2025-12-10 amount=1062.50 count=2"] == [111, 112]
    assert [v for k, v in ids.items() if k[1] == "R005"] == [[None]]


def test_evidence_amounts_add_up(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = queries.finding_evidence(spark, folder).checkpoint()
    loans, sched, txns, acc = (read_table(spark, folder, n) for n in ["loans", "loan_schedule", "loan_transactions", "accruals_monthly"])
    found = rules.all_rules(loans, sched, txns, acc, defaults.AUDIT_START, defaults.AUDIT_END).select("loan_id", "rule_code", "details").distinct()
    assert got.select("loan_id", "rule_code", "details").distinct().exceptAll(found).count() == 0
    sums = got.groupBy("loan_id", "rule_code", "details").agg(
        F.coalesce(F.sum("amount"), F.lit(D("0.00"))).alias("total"), F.count("txn_id").alias("n"))
    assert sums.count() == found.count()
    paid = F.regexp_extract("details", "Paid=(-?[0-9.]+)$", 1).cast("decimal(24,2)")
    assert sums.filter("rule_code = 'R002'").filter(F.col("total") != paid).count() == 0
    assert sums.filter("rule_code = 'R004'").filter(F.col("n") != F.regexp_extract("details", "count=([0-9]+)$", 1).cast("int")).count() == 0


def test_restatement_of_the_worked_ledger(spark):
    late = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)
    rows = [dict(r, created_at=late) if r["txn_id"] in (109, 112, 114) else r for r in seed.TRANSACTIONS]
    t = seed.tables(spark, loan_transactions=rows)
    got = evidence.audit_restatement(t["loan_schedule"], t["loan_transactions"], *WINDOW, "2026-02-05 00:00:00")
    assert sorted((r.loan_id, r.rule_code, r.change, r.details.split("=")[-1]) for r in got.collect()) == [
        (1, "R003", "WITHDRAWN", "Late repayment on 2025-12-30 for due 2025-11-20 (grace 7d) but no penalty posted near repayment."),
        (1, "R003", "WITHDRAWN", "Late repayment on 2025-12-30 for due 2025-12-20 (grace 7d) but no penalty posted near repayment."),
        (2, "R004", "ADDED", "2"), (3, "R001", "ADDED", "35500.00"), (3, "R001", "WITHDRAWN", "30000.00")]
    assert evidence.audit_restatement(t["loan_schedule"], t["loan_transactions"], *WINDOW, "2026-03-01 00:00:00").count() == 0


def test_restatement_equals_two_audits(spark):
    folder = os.path.join(data_root(), "sf0.01")
    sched, txns = (read_table(spark, folder, n) for n in ["loan_schedule", "loan_transactions"])
    known = txns.filter(F.col("created_at") < F.timestamp_seconds(F.lit(int(dt.datetime(2026, 2, 5, tzinfo=dt.timezone.utc).timestamp()))))
    sides = [{tuple(r) for r in rules.ledger_rules(sched, t, *WINDOW).select("loan_id", "rule_code", "details").collect()} for t in (txns, known)]
    want = {(*r, "ADDED") for r in sides[0] - sides[1]} | {(*r, "WITHDRAWN") for r in sides[1] - sides[0]}
    got = queries.audit_restatement(spark, folder).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
