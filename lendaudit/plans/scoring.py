"""Scoring jobs over a ledger folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendaudit.operators import scoring
from lendaudit.plans import defaults as D
from lendaudit.sources import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def default_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return scoring.default_risk_scores(loans, sched, txns)


def repayment_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return scoring.repayment_delay_forecast(loans, sched, txns, D.AS_OF)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    loans, sched, txns = _t(spark, folder, "loans", "loan_schedule", "loan_transactions")
    return scoring.transaction_anomaly_scores(loans, sched, txns)
