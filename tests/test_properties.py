"""Laws the operators must keep: balance-insensitive joins, dense ids, merge idempotence, range equals steps."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from lendaudit.operators import accrual, reports, scoring, skew
from lendaudit.operators.ids import assign_ids
from lendaudit.operators.skew import hot_keys
from lendaudit.plans import defaults as D, queries
from lendaudit.sources import read_table
from lendaudit.streaming import ledger_streams
from tests.conftest import data_root
from tests.helpers import rows_of


def test_salted_join_gives_the_plain_join(spark, small_folder):
    txns = read_table(spark, small_folder, "loan_transactions")
    loans = read_table(spark, small_folder, "loans")
    sched = read_table(spark, small_folder, "loan_schedule")
    # With 50 target tasks the facility loan is hot and split into salts.
    assert hot_keys(txns, ["loan_id"], 50).count() >= 1
    salted = reports.late_repayments(txns, loans, sched, target_tasks=50)
    plain = reports.late_repayments(txns, loans, sched, target_tasks=1)
    assert rows_of(salted) == rows_of(plain)


def test_ids_are_dense_and_follow_the_order(spark, small_folder):
    txns = read_table(spark, small_folder, "loan_transactions").select("txn_id", "loan_id")
    numbered = assign_ids(txns, "new_id", 1000, order_by=["loan_id", "txn_id"],
                          group_by=(F.col("txn_id") % 3), buckets=7)
    rows = numbered.orderBy("new_id").collect()
    assert [r.new_id for r in rows] == list(range(1001, 1001 + txns.count()))
    keys = [(r.txn_id % 3, r.loan_id, r.txn_id) for r in rows]
    assert keys == sorted(keys)


def test_ids_follow_the_order_when_one_leading_value_holds_most_rows(spark):
    # Made-up rows: loan 7 holds 900 of 1000 rows, with nulls and ties in the second key.
    rows = [(7, i % 450 if i % 50 else None) for i in range(900)] + [(i, i) for i in range(100)]
    df = spark.createDataFrame(rows, "loan_id bigint, detail bigint")
    numbered = assign_ids(df, "new_id", 0, order_by=["loan_id", "detail"], buckets=8)
    got = numbered.orderBy("new_id").collect()
    assert [r.new_id for r in got] == list(range(1, 1001))
    keys = [(r.loan_id, -1 if r.detail is None else r.detail) for r in got]
    assert keys == sorted(keys)


def test_range_equals_month_by_month(spark):
    folder = os.path.join(data_root(), "sf0.001")
    loans, sched, acc = (read_table(spark, folder, n) for n in ["loans", "loan_schedule", "accruals_monthly"])
    first, last = dt.date(2026, 1, 1), dt.date(2026, 5, 1)
    stepped = acc
    month = first
    while month <= last:
        stepped = accrual.upsert_accruals(stepped, accrual.accrue_month(loans, sched, stepped, month))
        stepped = spark.createDataFrame(stepped.collect(), stepped.schema)
        month = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    ranged = accrual.upsert_accruals(acc, accrual.accrue_range(loans, sched, acc, first, last))
    cols = ["loan_id", "accrual_month", "opening_principal", "interest_accrued", "penalty_accrued",
            "closing_principal"]
    assert rows_of(ranged.select(*cols)) == rows_of(stepped.select(*cols))
    stored_max = acc.agg(F.max("accrual_id")).first()[0]
    ids = [r.accrual_id for r in ranged.collect()]
    assert len(ids) == len(set(ids))
    assert all(i > stored_max for i in set(ids) - {r.accrual_id for r in acc.collect()})


def test_merge_is_idempotent(spark, small_folder):
    loans, sched, acc = (read_table(spark, small_folder, n) for n in ["loans", "loan_schedule", "accruals_monthly"])
    fresh = accrual.accrue_month(loans, sched, acc, "2026-06-15")
    once = accrual.upsert_accruals(acc, fresh)
    once = spark.createDataFrame(once.collect(), once.schema)
    assert rows_of(accrual.upsert_accruals(once, fresh)) == rows_of(once)


def test_negative_scheduled_principal_follows_the_recurrence(spark):
    from decimal import Decimal as D
    from tests import seed
    dues = ["9000.00", "20000.00", "-7500.00", "1000.00"]
    sched = [{"schedule_id": k + 1, "loan_id": 1, "due_date": dt.date(2026, k + 1, 5),
              "expected_principal_due": D(v), "expected_interest_due": D("0.00"), "grace_days": 5}
             for k, v in enumerate(dues)]
    t = seed.tables(spark, loan_schedule=sched, accruals_monthly=[])
    rows = accrual.accrue_range(t["loans"], t["loan_schedule"], t["accruals_monthly"], "2026-01-01", "2026-04-01")
    closing = [str(r.closing_principal) for r in rows.filter("loan_id = 1").orderBy("accrual_month").collect()]
    assert closing == ["15000.00", "0.00", "7500.00", "6500.00"]


@pytest.mark.parametrize("query", [queries.roll_rate_matrix, queries.instalment_settlement,
                                   queries.delinquency_aging, queries.approx_days_late_quantiles])
def test_settlement_spreads_over_more_tasks_as_tables_grow(spark, small_folder, monkeypatch, query):
    want = rows_of(query(spark, small_folder))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    plan = query(spark, small_folder)
    assert _spread_by(plan, "loan_id#", sum(read_table(spark, small_folder, t).count() for t in ("loan_schedule", "loan_transactions")))
    assert rows_of(plan) == want


def _spread_by(plan, keys: str, rows: int) -> bool:
    """Whether rows are shuffled by ``keys`` over one task per 100 rows."""
    text = re.sub(r"#\d+L?", "#", plan._jdf.queryExecution().executedPlan().toString())
    return f"hashpartitioning({keys}, {-(-rows // 100)})" in text


@pytest.mark.parametrize("query, tables", [
    (queries.loan_cash_timeline, ["loan_transactions"]),
    (queries.loan_realized_return, ["loan_transactions"]),
    (queries.vintage_repayment_curves, ["loan_schedule", "loan_transactions"]),
])
def test_loan_histories_spread_over_more_tasks_as_tables_grow(spark, small_folder, monkeypatch, query, tables):
    want = rows_of(query(spark, small_folder))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    plan = query(spark, small_folder)
    assert _spread_by(plan, "loan_id#", sum(read_table(spark, small_folder, t).count() for t in tables))
    assert rows_of(plan) == want


def test_stream_batch_spreads_over_more_tasks_as_it_grows(spark, small_folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    batch = read_table(spark, small_folder, "loan_transactions")
    rows = ledger_streams.new_rows(batch, 0, f"{scratch_dir}/changelog")
    assert _spread_by(rows, "txn_id#", batch.count())
    assert rows.count() == batch.select("txn_id").distinct().count()


def test_delay_features_spread_over_more_tasks_as_tables_grow(spark, small_folder, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    loans, sched, txns = (read_table(spark, small_folder, t) for t in ("loans", "loan_schedule", "loan_transactions"))
    assert _spread_by(scoring.delay_features(loans, sched, txns, D.AS_OF), "loan_id#", sched.count())
