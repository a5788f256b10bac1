"""Threshold and edge cases the demo ledger does not reach."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from lendaudit.operators import accrual, cashflow, graph, postings, reports, rules
from lendaudit.operators.findings import purge_recent_findings
from tests import seed
from tests.helpers import spark_frame

START, END = "2025-10-01", "2026-01-31"


def txn(i, loan, day, kind, amount, ref=None, frm=3, to=1):
    return seed._txn(i, loan, day, kind, frm, to, amount, ref)


def one_loan_schedule(due="2025-11-05", principal="100.00", interest="1.00", grace=5, n=1, sid=1, loan=1):
    out = []
    for k in range(n):
        day = (dt.date.fromisoformat(due).replace(day=5) if k == 0 else
               (dt.date.fromisoformat(due) + dt.timedelta(days=31 * k)).replace(day=5))
        out.append({"schedule_id": sid + k, "loan_id": loan, "due_date": day,
                    "expected_principal_due": D(principal), "expected_interest_due": D(interest),
                    "grace_days": grace})
    return out


def run_rule(spark, rule, txns, schedule=None, accruals=None):
    t = seed.tables(spark, loan_transactions=txns, loan_schedule=schedule or seed.SCHEDULE,
                    accruals_monthly=accruals or seed.ACCRUALS)
    if rule == "r001":
        return rules.r001_pass_through_shortfall(t["loan_transactions"], START, END).collect()
    if rule == "r002":
        return rules.r002_repayment_shortfall(t["loan_schedule"], t["loan_transactions"], START, END).collect()
    if rule == "r003":
        return rules.r003_late_without_penalty(t["loan_schedule"], t["loan_transactions"], START, END).collect()
    if rule == "r004":
        return rules.r004_duplicate_repayments(t["loan_transactions"], START, END).collect()
    return rules.r005_accrual_mismatch(t["accruals_monthly"], t["loans"], START, END).collect()


def test_r001_boundaries(spark):
    short = [txn(1, 1, "2025-10-01", "DISBURSEMENT", "100.00"), txn(2, 1, "2025-10-02", "PASS_THROUGH", "99.99")]
    assert len(run_rule(spark, "r001", short)) == 1
    over = [txn(1, 1, "2025-10-01", "DISBURSEMENT", "100.00"), txn(2, 1, "2025-10-02", "PASS_THROUGH", "101.00")]
    assert run_rule(spark, "r001", over) == []
    only_pass = [txn(2, 1, "2025-10-02", "PASS_THROUGH", "100.00")]
    assert run_rule(spark, "r001", only_pass) == []
    edge = [txn(1, 1, "2026-01-31", "DISBURSEMENT", "100.00"), txn(2, 1, "2026-02-01", "PASS_THROUGH", "100.00")]
    assert len(run_rule(spark, "r001", edge)) == 1
    # Exact copies of a row count once; type text is compared trimmed and case-blind.
    copies = [txn(1, 1, "2025-10-01", "DISBURSEMENT", "100.00"), txn(1, 1, "2025-10-01", "DISBURSEMENT", "100.00"),
              txn(2, 1, "2025-10-02", " pass_through", "100.00")]
    assert run_rule(spark, "r001", copies) == []


def test_r002_boundaries(spark):
    sched = one_loan_schedule()
    assert run_rule(spark, "r002", [txn(1, 1, "2025-11-05", "REPAYMENT", "100.99")], sched) == []
    assert len(run_rule(spark, "r002", [txn(1, 1, "2025-11-05", "REPAYMENT", "100.98")], sched)) == 1
    early = run_rule(spark, "r002", [txn(1, 1, "2025-11-04", "REPAYMENT", "101.00")], sched)
    assert len(early) == 1 and early[0].actual_value == D("0.00")


def test_r003_grace_and_penalty_window(spark):
    sched = one_loan_schedule(grace=5)
    on_last_grace_day = [txn(1, 1, "2025-11-10", "REPAYMENT", "101.00")]
    assert run_rule(spark, "r003", on_last_grace_day, sched) == []
    a_day_later = [txn(1, 1, "2025-11-11", "REPAYMENT", "101.00")]
    assert len(run_rule(spark, "r003", a_day_later, sched)) == 1
    for offset, expected in [(-1, 1), (0, 0), (3, 0), (4, 1)]:
        day = (dt.date(2025, 11, 11) + dt.timedelta(days=offset)).isoformat()
        rows = a_day_later + [txn(2, 1, day, "PENALTY", "25.00")]
        assert len(run_rule(spark, "r003", rows, sched)) == expected, offset
    assert len(run_rule(spark, "r003", [txn(1, 1, "2025-12-20", "REPAYMENT", "1.00")], sched)) == 1  # 45 days
    assert run_rule(spark, "r003", [txn(1, 1, "2025-12-21", "REPAYMENT", "1.00")], sched) == []  # 46 days


def test_r003_on_time_payment_flags_previous_instalment(spark):
    sched = one_loan_schedule(n=2)
    rows = run_rule(spark, "r003", [txn(1, 1, "2025-12-05", "REPAYMENT", "101.00")], sched)
    assert [r.details for r in rows] == [
        "Late repayment on 2025-12-05 for due 2025-11-05 (grace 5d) but no penalty posted near repayment."]


def test_r004_three_equal_repayments(spark):
    rows = run_rule(spark, "r004", [txn(i, 1, "2025-11-05", "REPAYMENT", "10.00", ref=f"R{i}") for i in (1, 2, 3)])
    assert [r.details for r in rows] == ["Duplicate repayment detected on 2025-11-05 amount=10.00 count=3"]


def test_r005_tolerance_and_mid_month_window(spark):
    def acc(interest):
        return [seed._acc(1, 1, "2025-10-01", "40000.00", interest, "38000.00")]
    assert run_rule(spark, "r005", [], accruals=acc("300.50")) == []
    assert len(run_rule(spark, "r005", [], accruals=acc("300.51"))) == 1
    assert len(run_rule(spark, "r005", [], accruals=acc("299.49"))) == 1
    t = seed.tables(spark, accruals_monthly=acc("300.51"))
    mid = rules.r005_accrual_mismatch(t["accruals_monthly"], t["loans"], "2025-10-20", "2025-10-25").collect()
    assert len(mid) == 1


def test_interest_rounds_half_away_from_zero(spark):
    loans = [dict(seed.LOANS[0], principal_amount=D("134.00"))]
    t = seed.tables(spark, loans=loans, accruals_monthly=[], loan_schedule=one_loan_schedule(principal="500.00"))
    row = accrual.accrue_month(t["loans"], t["loan_schedule"], t["accruals_monthly"], "2025-11-01").collect()[0]
    assert (row.interest_accrued, row.closing_principal) == (D("1.01"), D("0.00"))


def test_upsert_keeps_inactive_rows_and_resets_penalty(spark):
    loans = [seed.LOANS[0], dict(seed.LOANS[1], status="CLOSED")]
    stored = [dict(seed._acc(1, 1, "2025-11-01", "1.00", "1.00", "1.00"), penalty_accrued=D("5.00")),
              seed._acc(2, 2, "2025-11-01", "1.00", "1.00", "1.00"),
              seed._acc(7, 1, "2025-11-01", "2.00", "2.00", "2.00")]
    t = seed.tables(spark, loans=loans, accruals_monthly=stored)
    fresh = accrual.accrue_month(t["loans"], t["loan_schedule"], t["accruals_monthly"], "2025-11-01")
    merged = {r.accrual_id: r for r in accrual.upsert_accruals(t["accruals_monthly"], fresh).collect()}
    assert set(merged) == {1, 2}
    assert merged[1].penalty_accrued == D("0.00") and merged[1].opening_principal == D("24000.00")
    assert merged[2].opening_principal == D("1.00")
    again = accrual.upsert_accruals(accrual.upsert_accruals(t["accruals_monthly"], fresh), fresh)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.values()))


def test_purge_cut_is_exactly_24_hours(spark):
    run_ts = "2026-07-01 00:00:00"
    base = {"loan_id": 1, "rule_code": "R001", "severity": "HIGH", "expected_value": None,
            "actual_value": None, "delta_value": None, "details": "x"}
    rows = [dict(base, finding_id=1, created_at=dt.datetime(2026, 6, 30, 0, 0, 0, tzinfo=dt.timezone.utc)),
            dict(base, finding_id=2, created_at=dt.datetime(2026, 6, 29, 23, 59, 59, tzinfo=dt.timezone.utc))]
    f = spark_frame(spark, rows, "audit_findings")
    assert [r.finding_id for r in purge_recent_findings(f, run_ts).collect()] == [2]


def test_cashflow_zero_totals_and_adjustments(spark):
    rows = [txn(1, 1, "2025-10-01", "ADJUSTMENT", "10.00")]
    t = seed.tables(spark, loan_transactions=rows)
    out = {r.loan_id: tuple(r)[2:] for r in reports.cashflow_summary(t["loans"], t["loan_transactions"]).collect()}
    assert out[1] == (D("0.00"),) * 4 and out[2] == (D("0.00"),) * 4


def test_late_repayment_pairs_every_missed_instalment(spark):
    sched = one_loan_schedule(n=3)
    t = seed.tables(spark, loan_schedule=sched, loan_transactions=[txn(1, 1, "2026-02-20", "REPAYMENT", "5.00")])
    assert len(reports.late_repayments(t["loan_transactions"], t["loans"], t["loan_schedule"]).collect()) == 3


def _posting(seq, **kw):
    base = {"seq": seq, "batch_id": "B1", "received_at": seed.TS, "loan_id": 1, "txn_date": seed.d("2025-12-01"),
            "txn_type": "REPAYMENT", "from_company_id": 3, "to_company_id": 1, "amount": D("10.0000"),
            "external_ref": None, "notes": None}
    base.update(kw)
    return base


def test_posting_reasons(spark):
    loans = [seed.LOANS[0], dict(seed.LOANS[1], status="CLOSED")]
    feed = [
        _posting(1, amount=D("0")), _posting(2, amount=D("-1")), _posting(3, amount=D("0.0040")),
        _posting(4, amount=D("-5"), txn_type="FEE", loan_id=99),
        _posting(5, txn_type=" repayment "), _posting(20, txn_type="FEE"), _posting(6, loan_id=None), _posting(7, loan_id=2),
        _posting(8, txn_date=None), _posting(9, from_company_id=77),
        _posting(10, external_ref="back 2a", loan_id=2), _posting(11, external_ref="BACK 2A", loan_id=2),
        _posting(12, external_ref="NEW-1"), _posting(13, external_ref="new-1"),
        _posting(14, external_ref=None), _posting(15, external_ref=None),
        _posting(16, amount=D("1000000000000.0000")), _posting(17, notes="n" * 256),
        _posting(18, external_ref="NEW-2", amount=D("-1")), _posting(19, external_ref="NEW-2"),
    ]
    t = seed.tables(spark, loans=loans)
    p = spark_frame(spark, feed + [feed[0]], "postings")
    got = {r.seq: r.reason for r in postings.validate_postings(p, t["loans"], t["companies"],
                                                                t["loan_transactions"]).collect()}
    with pytest.raises(postings.BadPosting, match="posting 1: Amount must be > 0"):
        postings.validate_postings(p, t["loans"], t["companies"], t["loan_transactions"], strict=True)
    assert got == {
        1: "Amount must be > 0", 2: "Amount must be > 0", 3: "Amount must be > 0", 4: "Amount must be > 0",
        5: None, 6: "Invalid loan_id", 7: None, 8: "Missing required value", 9: "Invalid company_id",
        10: "Duplicate external_ref", 11: "Duplicate external_ref", 12: None, 13: "Duplicate external_ref",
        14: None, 15: None, 16: "Invalid value", 17: "Invalid value", 18: "Amount must be > 0", 19: None,
        20: "Invalid txn_type",
    }


def test_flow_direction_flags_swapped_parties(spark):
    rows = [txn(1, 1, "2025-10-01", "DISBURSEMENT", "1.00", frm=1, to=2),
            txn(2, 1, "2025-10-02", "PASS_THROUGH", "1.00", frm=3, to=2),
            txn(3, 1, "2025-10-03", "ADJUSTMENT", "1.00", frm=9, to=9)]
    t = seed.tables(spark, loan_transactions=rows)
    out = cashflow.flow_direction_check(t["loans"], t["loan_transactions"]).collect()
    assert [(r.txn_id, r.expected_from, r.expected_to) for r in out] == [(2, 2, 3)]


def test_late_pairs_match_every_pair_checked_by_hand(spark):
    # Made-up days and instalments around period edges, with negative and null grace.
    base = dt.date(2025, 1, 1)
    days = [(1, base + dt.timedelta(days=k)) for k in range(0, 200, 3)] + [(2, base + dt.timedelta(days=50))]
    sched = [(1, 10 + k, base + dt.timedelta(days=7 * k), g)
             for k, g in enumerate([0, 5, -2, 45, None, 1, 30, 0, 3, 44, 46, 2] * 2)]
    sched.append((2, 99, base + dt.timedelta(days=5), 0))
    d = spark.createDataFrame(days, "loan_id bigint, repayment_date date")
    s = spark.createDataFrame(sched, "loan_id bigint, schedule_id bigint, due_date date, grace_days int")
    got = sorted(tuple(r) for r in rules.late_pairs(d, s, 45).collect())
    want = sorted((loan, day, sid, due, g) for loan, day in days for sl, sid, due, g in sched
                  if sl == loan and g is not None and day - dt.timedelta(days=45) <= due <= day
                  and day > due + dt.timedelta(days=g))
    assert got == want and want


def test_counterparty_groups_follow_a_long_chain(spark):
    # Made-up payments: a chain 20 - 19 - ... - 1 (one group) and a separate pair 30 - 31.
    rows = [(k + 1, k) for k in range(1, 20)] + [(31, 30), (30, 31), (5, None)]
    txns = spark.createDataFrame(rows, "from_company_id bigint, to_company_id bigint")
    got = {r.company_id: r.group_id for r in graph.counterparty_groups(txns).collect()}
    assert got == {**{k: 1 for k in range(1, 21)}, 30: 30, 31: 30}
