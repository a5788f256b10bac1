"""Which instalments every repayment pays, oldest first.

A loan's repayments in order, laid end to end, cover a stretch of money, and
so do its instalments.  A repayment pays an instalment where their stretches
overlap.  The overlaps are read off the sorted ends of both, so no repayment is
paired with every instalment.

This is done twice: first for whole repayment days, of which a loan has at
most one per calendar day, then within each day.  No task ever sorts all the
repayments of a loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import wide_money
from lendaudit.operators.ledger import DISTINCT_LEDGER_SQL, distinct_ledger

_AMOUNT = "decimal(38,2)"


def laid_end_to_end(rows: DataFrame, keys: list[str], order: list[str], amount: str) -> DataFrame:
    """Replace ``amount`` by ``end``: the total of the key's amounts up to and including the row."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("end", F.sum(F.col(amount).cast(_AMOUNT)).over(w).cast(_AMOUNT)).drop(amount)


def overlaps(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Split the stretches of ``left`` where those of ``right`` end: both sides' columns, ``end`` and ``size``.

    Each side has the ``keys``, its own columns and ``end``; its stretches lie
    end to end from 0.  What lies beyond the last stretch of ``right`` has null
    for its columns; what lies beyond ``left`` is left out.
    """
    own = {side: [c for c in df.columns if c not in (*keys, "end")] for side, df in (("_l", left), ("_r", right))}
    ends = left.select(*keys, "end", F.struct(*own["_l"]).alias("_l")).unionByName(
        right.select(*keys, "end", F.struct(*own["_r"]).alias("_r")), allowMissingColumns=True)
    # From the last end down, the owner of a piece is the last one met on each side.
    down = Window.partitionBy(*keys).orderBy(F.col("end").desc())
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        *keys, "end", (F.col("end") - F.coalesce(F.lead("end").over(down), F.lit(0))).cast(_AMOUNT).alias("size"),
        F.last("_l", ignorenulls=True).over(so_far).alias("_l"), F.last("_r", ignorenulls=True).over(so_far).alias("_r"))
    return (pieces.filter((F.col("size") > 0) & F.col("_l").isNotNull())
            .select(*keys, *[f"_l.{c}" for c in own["_l"]], *[f"_r.{c}" for c in own["_r"]], "end", "size"))


def repayment_allocation(schedule: DataFrame, txns: DataFrame) -> DataFrame:
    """The money that goes from each repayment to each instalment that it pays.

    Within a loan, repayments by date and id pay the instalments by due date
    and id, each in full before the next, also ahead of time.  Returns
    ``txn_id, schedule_id, loan_id, txn_date, due_date, allocated``.  Money
    left after the loan's last instalment has a null ``schedule_id`` and
    ``due_date``.  Repayments and instalments of 0 or less take no part.
    """
    paid = (distinct_ledger(txns, F.col("amount") > 0, ["REPAYMENT"]).select("loan_id", "txn_date", "txn_id", "amount"))
    due = (schedule.withColumn("asked", F.col("expected_principal_due") + F.col("expected_interest_due"))
           .filter("asked > 0").select("loan_id", "schedule_id", "due_date", "asked"))
    days = paid.groupBy("loan_id", "txn_date").agg(F.sum("amount").alias("amount"))
    parts = overlaps(laid_end_to_end(days, ["loan_id"], ["txn_date"], "amount"),
                     laid_end_to_end(due, ["loan_id"], ["due_date", "schedule_id"], "asked"), ["loan_id"])
    day = ["loan_id", "txn_date"]
    found = overlaps(laid_end_to_end(paid, day, ["txn_id"], "amount"),
                     laid_end_to_end(parts.withColumnRenamed("end", "_at"), day, ["_at"], "size").drop("_at"), day)
    return found.select("txn_id", "schedule_id", "loan_id", "txn_date", "due_date", wide_money("size").alias("allocated"))



# ---- reference SQL (DuckDB): every repayment against every instalment of its loan ----

REPAYMENT_ALLOCATION_SQL = f"""
WITH p AS (
  SELECT loan_id, txn_id, txn_date, amount,
         sum(amount) OVER (PARTITION BY loan_id ORDER BY txn_date, txn_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM {DISTINCT_LEDGER_SQL} l WHERE txn_type = 'REPAYMENT' AND amount > 0),
s AS (
  SELECT loan_id, schedule_id, due_date, expected_principal_due + expected_interest_due AS asked,
         sum(expected_principal_due + expected_interest_due)
           OVER (PARTITION BY loan_id ORDER BY due_date, schedule_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM loan_schedule WHERE expected_principal_due + expected_interest_due > 0),
m AS (
  SELECT p.txn_id, s.schedule_id, p.loan_id, p.txn_date, s.due_date,
         least(p.upto, s.upto) - greatest(p.upto - p.amount, s.upto - s.asked) AS allocated
  FROM p JOIN s ON s.loan_id = p.loan_id AND s.upto > p.upto - p.amount AND s.upto - s.asked < p.upto),
rest AS (
  SELECT p.txn_id, p.loan_id, p.txn_date, p.upto - greatest(p.upto - p.amount, coalesce(max(s.upto), 0)) AS allocated
  FROM p LEFT JOIN s ON s.loan_id = p.loan_id GROUP BY p.txn_id, p.loan_id, p.txn_date, p.upto, p.amount)
SELECT txn_id, schedule_id, loan_id, txn_date, due_date, CAST(allocated AS DECIMAL(24,2)) AS allocated FROM m
UNION ALL
SELECT txn_id, NULL, loan_id, txn_date, NULL, CAST(allocated AS DECIMAL(24,2)) FROM rest WHERE allocated > 0"""
