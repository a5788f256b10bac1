"""Enforced loading: refusals spread from companies to loans to their rows, and the written tables are clean."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lendaudit.operators import enforcement, quality
from lendaudit.plans import jobs, storage
from lendaudit.sources import read_table
from lendaudit.sources.schemas import STORED_TABLES
from tests import seed
from tests.conftest import data_root
from tests.helpers import rows_of


def written(spark, root):
    return {t: spark.read.parquet(storage.current_snapshot(spark, f"{root}/{t}")) for t in STORED_TABLES}


def test_refusals_spread_to_dependent_rows(spark, scratch_dir):
    companies = [*seed.COMPANIES, {"company_id": 4, "name": " tallow AND finch", "role": "BORROWER"},
                 {"company_id": 5, "name": "Broker", "role": "AGENT"}, {"company_id": 6, "name": "broker", "role": " lender"}]
    loans = [*seed.LOANS, dict(seed.LOANS[0], loan_id=4, borrower_company_id=4, external_ref="four"),
             dict(seed.LOANS[0], loan_id=5, lender_company_id=6, external_ref="NV/24-9"),
             dict(seed.LOANS[0], loan_id=6, external_ref="x" * 51), dict(seed.LOANS[0], loan_id=7, status="closed ", external_ref="nv/24-9 ")]
    schedule = [*seed.SCHEDULE, dict(seed.SCHEDULE[0], schedule_id=61, loan_id=6), dict(seed.SCHEDULE[0], schedule_id=62),
                dict(seed.SCHEDULE[0], schedule_id=63, loan_id=6, grace_days=None)]
    txns = [*seed.TRANSACTIONS, seed.TRANSACTIONS[0], dict(seed.TRANSACTIONS[0], txn_id=201, to_company_id=4),
            dict(seed.TRANSACTIONS[0], txn_id=202, txn_type=" disbursement"), dict(seed.TRANSACTIONS[0], txn_id=203, txn_type="refund", loan_id=6),
            dict(seed.TRANSACTIONS[5], txn_id=204), dict(seed.TRANSACTIONS[0], txn_id=101, amount=None)]
    t = seed.tables(spark, companies=companies, loans=loans, loan_schedule=schedule, loan_transactions=txns)
    refused = rows_of(jobs.load_enforced(t, scratch_dir))
    assert refused == sorted([
        ("companies", 4, "UNIQUE"), ("companies", 5, "DOMAIN"), ("loans", 4, "REFERENCE"), ("loans", 5, "UNIQUE"), ("loans", 6, "DOMAIN"),
        ("loans", 7, "UNIQUE"), ("loan_schedule", 61, "REFERENCE"), ("loan_schedule", 62, "UNIQUE"), ("loan_schedule", 63, "DOMAIN"),
        ("loan_transactions", 101, "DOMAIN"), ("loan_transactions", 201, "REFERENCE"), ("loan_transactions", 202, "UNIQUE"),
        ("loan_transactions", 203, "DOMAIN")], key=repr)
    kept = written(spark, scratch_dir)
    assert {r.role for r in kept["companies"].collect()} == {"LENDER", "BORROWER", "INTERMEDIARY"}
    assert kept["companies"].filter("company_id = 6").first().role == "LENDER"
    quarantined = spark.read.parquet(storage.current_snapshot(spark, f"{scratch_dir}/refused/loans"))
    assert quarantined.filter("loan_id = 7").first().external_ref == "nv/24-9 "


def test_written_tables_hold_no_violation(spark, scratch_dir):
    for folder in ("sf0.001", "with repeated ids"):
        raw = {t: read_table(spark, os.path.join(data_root(), "sf0.001"), t) for t in STORED_TABLES}
        if folder != "sf0.001":  # made up for the test: every ninth row again with the next row's id
            raw = {t: df.unionByName(df.filter(F.col(df.columns[0]) % 9 == 0).withColumn(df.columns[0], F.col(df.columns[0]) + 1))
                   for t, df in raw.items()}
        root = f"{scratch_dir}/{folder.replace(' ', '-')}"
        refused = jobs.load_enforced(raw, root)
        kept = written(spark, root)
        assert quality.check_domains(kept).count() == 0
        assert quality.check_unique_keys(kept).count() == 0
        assert quality.check_references(kept).count() == 0
        for t in STORED_TABLES:
            assert kept[t].count() + refused.filter(f"table_name = '{t}'").count() == raw[t].distinct().count()


@pytest.fixture()
def no_guessed_broadcasts(spark):
    """Joins as Spark plans them for large tables: only what the code marks as small is broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, usual)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_rows_are_not_shuffled_to_be_judged(spark, small_folder, no_guessed_broadcasts):
    plans = []

    def store(table, accepted, refused):
        plans.extend([plan_of(accepted), plan_of(refused)])
        return accepted

    enforcement.enforce({t: read_table(spark, small_folder, t) for t in STORED_TABLES}, store)
    assert len(plans) == 12 and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_violations_are_found_without_shuffling_all_rows(spark, small_folder, no_guessed_broadcasts):
    plan = plan_of(jobs.violation_rows({t: read_table(spark, small_folder, t) for t in STORED_TABLES}))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
