"""The ledger rows behind each audit finding, and how findings change when late rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import date_lit, timestamp_lit
from lendaudit.operators.ledger import distinct_ledger
from lendaudit.operators.rules import SOURCE_COLUMNS, all_rules, ledger_rules
from lendaudit.operators.skew import balanced_join

Day = str | dt.date
FINDING_IDENTITY = ["loan_id", "rule_code", "details"]
_ROW = ["txn_id", "txn_date", "txn_type", "amount"]


def _evidence_keys() -> Column:
    """The findings that a ledger row can be evidence for: rule, day and amount as in ``SOURCE_COLUMNS``."""
    day, amount = F.col("txn_date"), F.col("amount")
    no_day, no_amount = F.lit(None).cast("date"), F.lit(None).cast("decimal(14,2)")

    def key(rule: str, d: Column, a: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule_code"), d.alias("source_date"), a.alias("source_amount"))

    return F.when(F.col("txn_type") == "REPAYMENT", F.array(
        key("R002", day, no_amount), key("R003", day, no_amount), key("R004", day, amount))).otherwise(
        F.array(key("R001", no_day, no_amount)))


def finding_evidence(loans: DataFrame, schedule: DataFrame, txns: DataFrame, accruals: DataFrame,
                     start: Day, end: Day) -> DataFrame:
    """Every distinct finding of the audit window with each ledger row that it rests on.

    A pass-through shortfall rests on the loan's disbursements and
    pass-throughs in the window, the repayment rules on the repayments of the
    day in question, and a duplicate only on those of its amount.  A finding
    without such rows (no repayment at all, or an accrual) has one row with nulls.

    Findings carry the day and amount of their rows, so both sides meet in one
    equality join; a loan with many rows is spread over several tasks.
    """
    found = all_rules(loans, schedule, txns, accruals, start, end, sources=True)
    found = found.select(*FINDING_IDENTITY, *SOURCE_COLUMNS).distinct().checkpoint()
    rows = distinct_ledger(txns, F.col("txn_date").between(date_lit(start), date_lit(end)),
                           ["DISBURSEMENT", "PASS_THROUGH", "REPAYMENT"])
    rows = rows.select("loan_id", *_ROW, F.explode(_evidence_keys()).alias("_k")).select("loan_id", *_ROW, "_k.*")

    def keyed(df: DataFrame) -> DataFrame:
        """One text for rule, day and amount, in which nulls are equal."""
        return df.withColumn("_source", F.concat_ws(" ", "rule_code", "source_date", "source_amount")).drop("rule_code", *SOURCE_COLUMNS)

    named = keyed(found.withColumn("_rule", F.col("rule_code"))).withColumnRenamed("_rule", "rule_code")
    backed = balanced_join(keyed(rows), named, ["loan_id", "_source"], spread=F.xxhash64("txn_id")).select(*FINDING_IDENTITY, *_ROW).checkpoint()
    bare = found.select(*FINDING_IDENTITY).join(backed.select(*FINDING_IDENTITY).distinct(), FINDING_IDENTITY, "left_anti")
    return backed.unionByName(bare, allowMissingColumns=True)


def audit_restatement(schedule: DataFrame, txns: DataFrame, start: Day, end: Day, as_of: str) -> DataFrame:
    """Findings of the ledger rules that late rows add or withdraw: ``loan_id, rule_code, details, change``.

    The rules are applied to the ledger as known at ``as_of`` and to the whole
    ledger.  Only loans with rows recorded since can differ, so both are cut to
    those loans first, and the cut ledger is stored once for all rules.
    """
    late = F.col("created_at") >= timestamp_lit(as_of)
    touched = txns.filter(late).select("loan_id").distinct().checkpoint()
    now = balanced_join(txns, touched, ["loan_id"], how="left_semi", spread=F.xxhash64("txn_id")).checkpoint()
    schedule = schedule.join(touched, "loan_id", "left_semi")
    both = ledger_rules(schedule, now, start, end).withColumn("_now", F.lit(True)).unionByName(
        ledger_rules(schedule, now.filter(~late), start, end).withColumn("_now", F.lit(False)))
    return (both.groupBy(*FINDING_IDENTITY).agg(F.min("_now").alias("_always"), F.max("_now").alias("_ever"))
            .filter(F.col("_always") == F.col("_ever"))
            .select(*FINDING_IDENTITY, F.when(F.col("_ever"), "ADDED").otherwise("WITHDRAWN").alias("change")))
