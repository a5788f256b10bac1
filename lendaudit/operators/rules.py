"""The five audit rules.

Each rule returns ``loan_id, rule_code, severity, expected_value,
actual_value, delta_value, details`` for a window of dates, both ends
included.  Thresholds are keyword arguments with the audit's defaults.  The
rules look neither at loan status nor at who paid whom.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendaudit.functions import (
    canon, date_lit, date_text, money, money_text, month_start, monthly_interest,
    typed_null, zero_money,
)
from lendaudit.operators.ledger import DISTINCT_LEDGER_SQL, distinct_ledger, of_type
from lendaudit.sources.schemas import MONEY

FINDING_COLUMNS = ["loan_id", "rule_code", "severity", "expected_value", "actual_value",
                   "delta_value", "details"]

# Rule codes, their severities and their order in a run.
RULES = [("R001", "HIGH"), ("R002", "HIGH"), ("R003", "MEDIUM"), ("R004", "MEDIUM"),
         ("R005", "LOW")]

Day = str | dt.date


# What names the ledger rows behind a finding, beside its loan: their day and amount, where the rule looks at them.
SOURCE_COLUMNS = ["source_date", "source_amount"]


def _finding(df: DataFrame, rule: str, severity: str, expected, actual, delta, details,
             sources: bool = False, day: str | None = None, amount: str | None = None) -> DataFrame:
    keys = [(F.col(day) if day else typed_null(T.DateType())).alias("source_date"),
            (money(amount) if amount else typed_null(MONEY)).alias("source_amount")] if sources else []
    return df.select(
        F.col("loan_id").cast("bigint").alias("loan_id"),
        F.lit(rule).alias("rule_code"),
        F.lit(severity).alias("severity"),
        money(expected).alias("expected_value"),
        money(actual).alias("actual_value"),
        money(delta).alias("delta_value"),
        details.alias("details"),
        *keys,
    )


#: Column of ``window_movements``: how many transactions a row stands for.
TIMES = "times"


def window_movements(txns: DataFrame, start: Day, end: Day, lookahead: int = 3) -> DataFrame:
    """What the ledger rules need of a window, read once: transactions counted by loan, day, type and amount.

    Penalties are covered up to ``lookahead`` days after the window.  The
    rules take this in place of the ledger.
    """
    day = F.col("txn_date")
    where = day.between(date_lit(start), F.date_add(date_lit(end), lookahead)) & (
        (day <= date_lit(end)) | (F.col("txn_type") == "PENALTY"))
    return (distinct_ledger(txns, where, ["DISBURSEMENT", "PASS_THROUGH", "REPAYMENT", "PENALTY"])
            .groupBy("loan_id", "txn_date", "txn_type", "amount").agg(F.count(F.lit(1)).alias(TIMES)))


def _movements(txns: DataFrame, where: Column | None, types: list[str]) -> DataFrame:
    """Distinct transactions of a ledger, or the rows of ``window_movements``, each with ``TIMES``."""
    if TIMES not in txns.columns:
        return distinct_ledger(txns, where, types).withColumn(TIMES, F.lit(1))
    rows = txns.filter(F.col("txn_type").isin(*types))
    return rows if where is None else rows.filter(where)


def daily_repayments(ledger: DataFrame, start: Day | None = None, end: Day | None = None) -> DataFrame:
    """Sum of REPAYMENT amounts per loan and day (``loan_id, txn_date, paid``).

    ``ledger`` is the raw ledger; each transaction counts once.  Aggregating to days first bounds every
    loan's rows by the calendar, however many repayments it has.
    """
    where = F.col("txn_date").between(date_lit(start), date_lit(end)) if start is not None else None
    rep = _movements(ledger, where, ["REPAYMENT"])
    return rep.groupBy("loan_id", "txn_date").agg(F.sum(F.col("amount") * F.col(TIMES)).alias("paid"))


def r001_pass_through_shortfall(txns: DataFrame, start: Day, end: Day, sources: bool = False) -> DataFrame:
    """Loans whose pass-throughs in the window total less than their disbursements in it.

    One aggregation per loan computes both sums; the disbursed sum stays null
    for a loan with no disbursement, which drops it.  There is no tolerance,
    and a pass-through just after the window counts as missing.
    """
    ledger = _movements(txns, F.col("txn_date").between(date_lit(start), date_lit(end)), ["DISBURSEMENT", "PASS_THROUGH"])
    amount = F.col("amount") * F.col(TIMES)
    sums = ledger.groupBy("loan_id").agg(
        F.sum(F.when(F.col("txn_type") == "DISBURSEMENT", amount)).alias("disbursed"),
        F.coalesce(F.sum(F.when(F.col("txn_type") == "PASS_THROUGH", amount)),
                   zero_money()).alias("passed"))
    short = sums.filter(F.col("disbursed").isNotNull() & (F.col("passed") < F.col("disbursed")))
    return _finding(
        short, "R001", "HIGH", "disbursed", "passed", F.col("disbursed") - F.col("passed"),
        F.concat(F.lit("Pass-through shortfall. Disbursed="), money_text(money("disbursed")),
                 F.lit(", Passed="), money_text(money("passed"))),
        sources)


def r002_repayment_shortfall(schedule: DataFrame, txns: DataFrame, start: Day, end: Day,
                             tolerance: Decimal = Decimal("0.01"), sources: bool = False) -> DataFrame:
    """Instalments due in the window that were underpaid on the due date itself.

    Only repayments dated exactly on the due date count; early, in-grace and
    late payments count as zero.  A gap of ``tolerance`` passes.
    """
    due = schedule.filter(F.col("due_date").between(date_lit(start), date_lit(end)))
    paid = daily_repayments(txns, start, end).withColumnRenamed("txn_date", "due_date")
    joined = (due.join(paid, ["loan_id", "due_date"], "left")
              .withColumn("expected", F.col("expected_principal_due") + F.col("expected_interest_due"))
              .withColumn("paid", F.coalesce(F.col("paid"), zero_money())))
    short = joined.filter(F.col("paid") + F.lit(tolerance) < F.col("expected"))
    return _finding(
        short, "R002", "HIGH", "expected", "paid", F.col("expected") - F.col("paid"),
        F.concat(F.lit("Repayment shortfall on "), date_text("due_date"),
                 F.lit(". Expected="), money_text(money("expected")),
                 F.lit(", Paid="), money_text(money("paid"))),
        sources, day="due_date")


def penalty_cover_days(ledger: DataFrame, lookahead: int = 3,
                       start: Day | None = None, end: Day | None = None) -> DataFrame:
    """Days ``d`` (per loan) that have a PENALTY dated from ``d`` to ``d + lookahead``.

    A penalty on day ``p`` covers ``p - lookahead`` to ``p``.  Expanding each
    penalty into those few days turns the band anti-join of the rule into an
    equi-join on ``(loan_id, day)``, and the distinct keeps it small.  With a
    window, only penalties that can cover a day in it are read.
    """
    pen = of_type(ledger, "PENALTY")
    if start is not None:
        pen = pen.filter(F.col("txn_date").between(date_lit(start), F.date_add(date_lit(end), lookahead)))
    return (pen.select("loan_id", F.explode(F.sequence(F.date_sub("txn_date", lookahead),
                                                      F.col("txn_date"))).alias("repayment_date"))
            .distinct())


def late_pairs(days: DataFrame, schedule: DataFrame, lookback: int) -> DataFrame:
    """Repayment days (``loan_id, repayment_date``) paired with the instalments they are late for.

    An instalment pairs with a day when it falls due from ``lookback`` days
    before the day to the day itself and the day is past its grace.  Dates
    are cut into periods of ``lookback + 1`` days: an instalment lies in one
    period, and the due dates a day can pair with lie in the day's own period
    or the one before, so the join matches on loan and period and compares
    only rows at most two periods apart, not every day of a loan with every
    instalment.  Columns: ``loan_id, repayment_date, schedule_id, due_date, grace_days``.
    """
    width = lookback + 1

    def period(c: Column) -> Column:
        return F.floor(F.unix_date(c) / F.lit(width))

    d = days.select("loan_id", "repayment_date", F.explode(F.array_distinct(F.array(
        period(F.date_sub("repayment_date", lookback)), period(F.col("repayment_date"))))).alias("_period"))
    s = schedule.select("loan_id", "schedule_id", "due_date", "grace_days", period(F.col("due_date")).alias("_period"))
    return d.join(s, (d.loan_id == s.loan_id) & (d._period == s._period)
                  & s.due_date.between(F.date_sub(d.repayment_date, lookback), d.repayment_date)
                  & (d.repayment_date > F.date_add(s.due_date, s.grace_days))
                  ).select(d.loan_id, d.repayment_date, s.schedule_id, s.due_date, s.grace_days)


def late_repayment_pairs(schedule: DataFrame, txns: DataFrame, start: Day | None = None,
                         end: Day | None = None, lookback: int = 45, lookahead: int = 3) -> DataFrame:
    """Repayment days past an instalment's grace, each flagged ``covered`` by a penalty.

    A repayment day is a distinct ``(loan_id, txn_date)`` of REPAYMENT rows.
    It pairs with every schedule row of its loan due from ``lookback`` days
    before to the day itself whose grace it is past.  ``covered`` is true when
    the loan has a PENALTY of any amount from that day to ``lookahead`` days
    after.  Columns: ``loan_id, repayment_date, schedule_id, due_date,
    grace_days, covered``.
    """
    ledger = txns.withColumn("txn_type", canon("txn_type"))
    rep = of_type(ledger, "REPAYMENT")
    sched = schedule
    if start is not None:
        rep = rep.filter(F.col("txn_date").between(date_lit(start), date_lit(end)))
        sched = sched.filter(F.col("due_date").between(F.date_sub(date_lit(start), lookback), date_lit(end)))
    days = rep.select("loan_id", F.col("txn_date").alias("repayment_date")).distinct()
    pairs = late_pairs(days, sched, lookback)
    cover = penalty_cover_days(ledger, lookahead, start, end).withColumn("covered", F.lit(True))
    return (pairs.join(cover, ["loan_id", "repayment_date"], "left")
            .withColumn("covered", F.coalesce(F.col("covered"), F.lit(False))))


def r003_late_without_penalty(schedule: DataFrame, txns: DataFrame, start: Day, end: Day,
                              lookback: int = 45, lookahead: int = 3, sources: bool = False) -> DataFrame:
    """Repayment days past an instalment's grace with no penalty within three days.

    Payments are not matched to instalments, so an on-time payment is flagged
    against the previous month's instalment when that one is past its grace.
    """
    pairs = late_repayment_pairs(schedule, txns, start, end, lookback, lookahead)
    kept = pairs.filter(~F.col("covered"))
    null = typed_null(MONEY)
    return _finding(
        kept, "R003", "MEDIUM", null, null, null,
        F.concat(F.lit("Late repayment on "), date_text("repayment_date"),
                 F.lit(" for due "), date_text("due_date"),
                 F.lit(" (grace "), F.col("grace_days").cast("string"),
                 F.lit("d) but no penalty posted near repayment.")),
        sources, day="repayment_date")


def r004_duplicate_repayments(txns: DataFrame, start: Day, end: Day, sources: bool = False) -> DataFrame:
    """Repayments posted more than once for the same loan, day and amount in the window."""
    rep = _movements(txns, F.col("txn_date").between(date_lit(start), date_lit(end)), ["REPAYMENT"])
    groups = (rep.groupBy("loan_id", "txn_date", "amount").agg(F.sum(TIMES).alias("n"))
              .filter(F.col("n") > 1))
    null = typed_null(MONEY)
    return _finding(
        groups, "R004", "MEDIUM", null, null, null,
        F.concat(F.lit("Duplicate repayment detected on "), date_text("txn_date"),
                 F.lit(" amount="), money_text("amount"),
                 F.lit(" count="), F.col("n").cast("string")),
        sources, day="txn_date", amount="amount")


def r005_accrual_mismatch(accruals: DataFrame, loans: DataFrame, start: Day, end: Day,
                          tolerance: Decimal = Decimal("0.50"), sources: bool = False) -> DataFrame:
    """Stored interest more than ``tolerance`` from interest recomputed on the stored opening.

    Both window ends move to the first of their month.  The delta is signed.
    """
    acc = accruals.filter(F.col("accrual_month").between(month_start(date_lit(start)),
                                                         month_start(date_lit(end))))
    rates = loans.select("loan_id", "interest_rate_annual")
    joined = (acc.join(rates, "loan_id")
              .withColumn("expected", money(monthly_interest("opening_principal", "interest_rate_annual"))))
    bad = joined.filter(F.abs(F.col("expected") - F.col("interest_accrued")) > F.lit(tolerance))
    return _finding(
        bad, "R005", "LOW", "expected", "interest_accrued",
        F.col("expected") - F.col("interest_accrued"),
        F.concat(F.lit("Interest accrual mismatch for "), date_text("accrual_month"),
                 F.lit(". Expected="), money_text("expected"),
                 F.lit(", Actual="), money_text("interest_accrued")),
        sources)


def ledger_rules(schedule: DataFrame, txns: DataFrame, start: Day, end: Day, sources: bool = False) -> DataFrame:
    """The union of the four rules on ledger rows, in rule order, for one window.

    The ledger is read and de-duplicated once; all four work on its counted
    movements, which are stored.  With ``sources``, ``SOURCE_COLUMNS`` say which ledger rows a finding rests on.
    """
    txns = window_movements(txns, start, end).checkpoint()
    return (r001_pass_through_shortfall(txns, start, end, sources=sources)
            .unionByName(r002_repayment_shortfall(schedule, txns, start, end, sources=sources))
            .unionByName(r003_late_without_penalty(schedule, txns, start, end, sources=sources))
            .unionByName(r004_duplicate_repayments(txns, start, end, sources=sources)))


def all_rules(loans: DataFrame, schedule: DataFrame, txns: DataFrame, accruals: DataFrame,
              start: Day, end: Day, sources: bool = False) -> DataFrame:
    """The union of the five rules, in rule order, for one window."""
    return ledger_rules(schedule, txns, start, end, sources).unionByName(
        r005_accrual_mismatch(accruals, loans, start, end, sources=sources))


# ---- reference SQL (DuckDB) over the default window ------------------------

_W = "DATE '2025-10-01' AND DATE '2026-01-31'"

R001_PASS_THROUGH_SHORTFALL_SQL = f"""
WITH s AS (
  SELECT loan_id,
         sum(CASE WHEN txn_type = 'DISBURSEMENT' THEN amount END) AS disbursed,
         coalesce(sum(CASE WHEN txn_type = 'PASS_THROUGH' THEN amount END), 0) AS passed
  FROM {DISTINCT_LEDGER_SQL} l
  WHERE txn_date BETWEEN {_W}
  GROUP BY loan_id)
SELECT loan_id, 'R001' AS rule_code, 'HIGH' AS severity,
       CAST(disbursed AS DECIMAL(14,2)) AS expected_value, CAST(passed AS DECIMAL(14,2)) AS actual_value,
       CAST(disbursed - passed AS DECIMAL(14,2)) AS delta_value,
       'Pass-through shortfall. Disbursed=' || CAST(CAST(disbursed AS DECIMAL(14,2)) AS VARCHAR)
         || ', Passed=' || CAST(CAST(passed AS DECIMAL(14,2)) AS VARCHAR) AS details
FROM s WHERE disbursed IS NOT NULL AND passed < disbursed"""

R002_REPAYMENT_SHORTFALL_SQL = f"""
WITH paid AS (
  SELECT loan_id, txn_date, sum(amount) AS paid FROM {DISTINCT_LEDGER_SQL} l
  WHERE txn_type = 'REPAYMENT' AND txn_date BETWEEN {_W} GROUP BY loan_id, txn_date),
r AS (
  SELECT s.loan_id, s.due_date, s.expected_principal_due + s.expected_interest_due AS expected,
         coalesce(p.paid, 0) AS paid
  FROM loan_schedule s LEFT JOIN paid p ON p.loan_id = s.loan_id AND p.txn_date = s.due_date
  WHERE s.due_date BETWEEN {_W})
SELECT loan_id, 'R002' AS rule_code, 'HIGH' AS severity, CAST(expected AS DECIMAL(14,2)) AS expected_value,
       CAST(paid AS DECIMAL(14,2)) AS actual_value, CAST(expected - paid AS DECIMAL(14,2)) AS delta_value,
       'Repayment shortfall on ' || strftime(due_date, '%Y-%m-%d') || '. Expected='
         || CAST(CAST(expected AS DECIMAL(14,2)) AS VARCHAR) || ', Paid='
         || CAST(CAST(paid AS DECIMAL(14,2)) AS VARCHAR) AS details
FROM r WHERE paid + 0.01 < expected"""

LATE_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT loan_id, txn_date, upper(trim(txn_type)) AS txn_type FROM loan_transactions),
days AS (SELECT DISTINCT loan_id, txn_date AS d FROM t WHERE txn_type = 'REPAYMENT' {day_filter}),
pairs AS (
  SELECT r.loan_id, r.d, s.schedule_id, s.due_date, s.grace_days FROM days r JOIN loan_schedule s
    ON s.loan_id = r.loan_id AND s.due_date BETWEEN r.d - INTERVAL 45 DAY AND r.d
  WHERE r.d > s.due_date + s.grace_days * INTERVAL 1 DAY)
SELECT p.*, EXISTS (SELECT 1 FROM t WHERE t.loan_id = p.loan_id AND t.txn_type = 'PENALTY'
                    AND t.txn_date BETWEEN p.d AND p.d + INTERVAL 3 DAY) AS covered
FROM pairs p"""

R003_LATE_WITHOUT_PENALTY_SQL = f"""
SELECT loan_id, 'R003' AS rule_code, 'MEDIUM' AS severity, CAST(NULL AS DECIMAL(14,2)) AS expected_value,
       CAST(NULL AS DECIMAL(14,2)) AS actual_value, CAST(NULL AS DECIMAL(14,2)) AS delta_value,
       'Late repayment on ' || strftime(d, '%Y-%m-%d') || ' for due ' || strftime(due_date, '%Y-%m-%d')
         || ' (grace ' || CAST(grace_days AS VARCHAR) || 'd) but no penalty posted near repayment.' AS details
FROM ({LATE_PAIRS_SQL.format(day_filter=f"AND txn_date BETWEEN {_W}")}) x WHERE NOT covered"""

R004_DUPLICATE_REPAYMENTS_SQL = f"""
SELECT loan_id, 'R004' AS rule_code, 'MEDIUM' AS severity, CAST(NULL AS DECIMAL(14,2)) AS expected_value,
       CAST(NULL AS DECIMAL(14,2)) AS actual_value, CAST(NULL AS DECIMAL(14,2)) AS delta_value,
       'Duplicate repayment detected on ' || strftime(txn_date, '%Y-%m-%d') || ' amount='
         || CAST(amount AS VARCHAR) || ' count=' || CAST(count(*) AS VARCHAR) AS details
FROM {DISTINCT_LEDGER_SQL} l
WHERE txn_type = 'REPAYMENT' AND txn_date BETWEEN {_W}
GROUP BY loan_id, txn_date, amount HAVING count(*) > 1"""
