"""The yearly return that a loan really earned its lender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import canon, wide_money, zero_money
from lendaudit.operators.ledger import distinct_ledger
from lendaudit.operators.skew import tasks_for

#: Halvings of the interval that holds the rate's logarithm; 80 exhaust a double.
STEPS = 80


def _discounted(flows: Column, log_rate: Column) -> Column:
    """The flows' total, each scaled back by its days at a yearly growth of ``exp(log_rate)``."""
    return F.aggregate(flows, F.lit(0.0), lambda total, f: total + f["amount"] * F.exp(-log_rate * f["days"] / 365))


def yearly_growth(flows: Column, paid_out: Column, received: Column, least_days: Column, most_days: Column) -> Column:
    """The growth at which what was received is worth what was paid out, by halving an interval.

    ``flows`` holds signed amounts (payments to the borrower negative) and their
    days since the last payment out, so those received have positive days.
    All money comes back after ``least_days`` to ``most_days``, which bounds the
    growth from both sides, and the flows' worth falls steadily as it rises.
    """
    gain = F.log(received.cast("double") / paid_out.cast("double")) * 365
    start = F.struct(F.least(gain / least_days, gain / most_days).alias("low"), F.greatest(gain / least_days, gain / most_days).alias("high"))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        # A list of one, so that the flows are discounted once for both bounds.
        return F.transform(F.array(_discounted(flows, middle) > 0), lambda above: F.struct(
            F.when(above, middle).otherwise(bounds["low"]).alias("low"),
            F.when(above, bounds["high"]).otherwise(middle).alias("high")))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halve, lambda b: F.exp((b["low"] + b["high"]) / 2))


def loan_realized_return(loans: DataFrame, txns: DataFrame) -> DataFrame:
    """Per closed loan: its agreed rate, money paid out and received, and the yearly growth it earned.

    1.12 is a return of 12% a year; below 1 is a loss.  There is no growth
    without money in both directions, with an amount of 0 or less, or when money
    came back on or before the day of the last disbursement.

    Movements are totalled per day before they are gathered, so a loan's list
    holds two entries per calendar day at most, however many rows it has.  Only
    closed loans' lists are searched for their growth.
    """
    closed = loans.filter(canon("status") == "CLOSED").select("loan_id", "interest_rate_annual")
    out = F.col("txn_type") == "DISBURSEMENT"
    tasks = tasks_for(txns)
    days = (distinct_ledger(txns, types=["DISBURSEMENT", "REPAYMENT", "PENALTY"], by=["loan_id", "txn_date"], tasks=tasks)
            .groupBy("loan_id", "txn_date", out.alias("_out"))
            .agg(F.sum("amount").alias("amount"), F.min("amount").alias("_least")))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("amount"))), zero_money())
    per_loan = days.repartition(tasks, "loan_id").groupBy("loan_id").agg(
        total(F.col("_out")).alias("disbursed"), total(~F.col("_out")).alias("received"), F.min("_least").alias("_least"),
        F.min(F.when(F.col("_out"), F.col("txn_date"))).alias("_first_out"), F.max(F.when(F.col("_out"), F.col("txn_date"))).alias("_last_out"),
        F.min(F.when(~F.col("_out"), F.col("txn_date"))).alias("_first_in"), F.max(F.when(~F.col("_out"), F.col("txn_date"))).alias("_last_in"),
        F.collect_list(F.struct(F.when(F.col("_out"), -F.col("amount")).otherwise(F.col("amount")).cast("double").alias("amount"),
                                F.col("txn_date").alias("day"))).alias("_flows"))
    flows = F.transform("_flows", lambda f: F.struct(f["amount"].alias("amount"), F.datediff(f["day"], "_last_out").cast("double").alias("days")))
    per_loan = closed.repartition(tasks, "loan_id").join(per_loan.withColumn("_flows", flows), "loan_id", "left")
    growth = yearly_growth(F.col("_flows"), F.col("disbursed"), F.col("received"), F.datediff("_first_in", "_last_out"),
                           F.datediff("_last_in", "_first_out"))
    per_loan = per_loan.withColumn("yearly_growth", F.when((F.col("_least") > 0) & (F.col("_first_in") > F.col("_last_out")), growth))
    return per_loan.select(
        "loan_id", "interest_rate_annual", *[wide_money(F.coalesce(c, zero_money())).alias(c) for c in ("disbursed", "received")], "yearly_growth")
