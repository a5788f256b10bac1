"""Learned and statistical scores: held-out quality and a brute-force check."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendaudit.operators import scoring
from lendaudit.sources import read_table
from tests.conftest import data_root
from tests.helpers import spark_frame


def test_default_risk_beats_the_bar_on_held_out_loans(spark):
    folder = os.path.join(data_root(), "sf0.01")
    loans, sched, txns = (read_table(spark, folder, n) for n in ["loans", "loan_schedule", "loan_transactions"])
    scores = scoring.default_risk_scores(loans, sched, txns)
    label = F.when(F.upper(F.trim("status")) == "DEFAULT", 1.0).when(F.upper(F.trim("status")) == "CLOSED", 0.0)
    held = (scores.join(loans.select("loan_id", label.alias("label")), "loan_id")
            .filter(F.col("label").isNotNull() & (F.col("loan_id") % 5 == 0)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.70
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_delay_forecast_beats_the_mean_on_later_instalments(spark):
    folder = os.path.join(data_root(), "sf0.01")
    loans, sched, txns = (read_table(spark, folder, n) for n in ["loans", "loan_schedule", "loan_transactions"])
    cut = dt.date(2025, 12, 31)
    forecast = scoring.repayment_delay_forecast(loans, sched, txns, cut)
    truth = scoring.delay_features(loans, sched, txns, dt.date(2026, 6, 30)).filter(
        (F.col("due_date") > F.lit(cut)) & F.col("days_late").isNotNull())
    train_mean = scoring.delay_features(loans, sched, txns, cut).filter(
        ~F.col("upcoming") & F.col("days_late").isNotNull()).agg(F.avg("days_late")).first()[0]
    pairs = forecast.join(truth.select("schedule_id", "days_late"), "schedule_id").toPandas()
    assert len(pairs) > 100
    model_mae = np.mean(np.abs(pairs.predicted_days_late - pairs.days_late))
    mean_mae = np.mean(np.abs(train_mean - pairs.days_late))
    assert model_mae < mean_mae


def test_anomaly_scores_match_a_direct_computation(spark, small_folder):
    loans, sched, txns = (read_table(spark, small_folder, n) for n in ["loans", "loan_schedule", "loan_transactions"])
    got = scoring.transaction_anomaly_scores(loans, sched, txns, target_tasks=50).toPandas().set_index("txn_id")
    # The session runs in UTC, so the collected naive timestamps are UTC wall clock.
    raw = txns.dropDuplicates(["txn_id"]).toPandas()
    raw["txn_type"] = raw.txn_type.str.strip().str.upper()
    raw["amount"] = raw.amount.astype(float)
    raw["lag"] = (raw.created_at.dt.normalize()
                  - raw.txn_date.astype("datetime64[ns]")).dt.days.astype(float)
    grp = raw.groupby(["loan_id", "txn_type"])
    for col in ["amount", "lag"]:
        mean = grp[col].transform("mean")
        sd = grp[col].transform(lambda s: s.std(ddof=0))
        raw[f"{col}_z"] = np.where(sd > 0, (raw[col] - mean).abs() / sd.where(sd > 0, 1), 0.0)
    raw = raw.set_index("txn_id")
    assert len(got) == len(raw)
    assert np.allclose(got.loc[raw.index, "amount_z"], raw.amount_z, atol=1e-6)
    assert np.allclose(got.loc[raw.index, "lag_z"], raw.lag_z, atol=1e-6)
    assert got.score.between(0, 1).all()


def test_a_far_too_large_disbursement_ranks_at_the_top(spark, small_folder):
    loans, sched, txns = (read_table(spark, small_folder, n) for n in ["loans", "loan_schedule", "loan_transactions"])
    only = (txns.filter("txn_type = 'DISBURSEMENT'").join(loans.select("loan_id", "principal_amount"), "loan_id")
            .groupBy("loan_id").agg(F.count("*").alias("n"), F.min("txn_id").alias("id"), F.max("principal_amount").alias("p"))
            .filter("n = 1").orderBy("loan_id").first())
    # The fault is made up here: ten times the principal, on a loan with a single disbursement.
    faulty = txns.withColumn("amount", F.when(F.col("txn_id") == only.id, F.lit(only.p * 10)).otherwise(F.col("amount"))
                             .cast("decimal(14,2)"))
    scores = scoring.transaction_anomaly_scores(loans, sched, faulty).toPandas().set_index("txn_id").score
    assert (scores >= scores[only.id]).mean() <= 0.01


def test_delay_history_stops_at_each_due_date(spark):
    day = dt.date
    loans = spark_frame(spark, [dict(loan_id=1, lender_company_id=1, borrower_company_id=2, intermediary_company_id=3,
                                     principal_amount=Decimal(300), interest_rate_annual=Decimal(0), start_date=day(2025, 1, 1),
                                     term_months=3, status="ACTIVE")], "loans")
    sched = spark_frame(spark, [dict(schedule_id=i, loan_id=1, due_date=day(2025, i + 1, 1), expected_principal_due=Decimal(100),
                                     expected_interest_due=Decimal(0), grace_days=5) for i in (1, 2, 3)], "loan_schedule")
    paid = [day(2025, 3, 11), day(2025, 3, 12), day(2025, 3, 30)]  # the first one only after the second was due
    txns = spark_frame(spark, [dict(txn_id=i, loan_id=1, txn_date=d, txn_type="REPAYMENT", from_company_id=3, to_company_id=1,
                                    amount=Decimal(100), created_at=dt.datetime(2025, 5, 1)) for i, d in enumerate(paid)],
                       "loan_transactions")
    rows = scoring.delay_features(loans, sched, txns, day(2025, 12, 31)).orderBy("schedule_id").collect()
    assert [r.days_late for r in rows] == [38, 11, -2]
    assert [(r.history_n, r.unsettled, r.history_max, r.last_days_late) for r in rows] == [(0, 0, 0, 0), (0, 1, 0, 0), (2, 0, 38, 11)]
