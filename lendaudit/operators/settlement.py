"""When instalments were settled, and how far each loan is in arrears.

An instalment is settled on the first day on which the loan's cumulative
repayments reach the cumulative amount due up to and including it.
Repayments are summed per loan and day first, so every per-loan step below
works on at most one row per calendar day, however many rows a loan has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendaudit.functions import canon, date_lit, month_start, wide_money, zero_money
from lendaudit.operators.ledger import DISTINCT_LEDGER_SQL, distinct_ledger
from lendaudit.operators.rules import LATE_PAIRS_SQL, late_repayment_pairs
from lendaudit.operators.skew import tasks_for

Day = str | dt.date

BUCKETS = ["CURRENT", "1-30", "31-60", "61-90", "90+"]


# What a row of a loan's time line stands for.
_LOAN, _REPAID, _INSTALMENT = 0, 1, 2


def _loan_events(loans: DataFrame, schedule: DataFrame, txns: DataFrame) -> DataFrame:
    """The instalments and repayment days of known loans in one table.

    Columns: ``loan_id``, ``_kind``, ``schedule_id`` (of instalments), ``day`` (due or paid),
    ``total`` (the loan's running amount due, or repaid), ``next_day`` (of the loan's next row
    of the kind) and, on instalments, ``settled_date``: the first repayment day whose total
    reaches theirs.

    A loan's rows are sorted by date for the totals, then by total, largest
    first, a repayment day ahead of an instalment of the same total; the
    earliest repayment day met so far is then the settlement date.  These are
    two sorted passes per loan over at most one row per instalment and
    calendar day, instead of pairing every instalment with every repayment
    day.  All rows are shuffled by loan once, over as many tasks as they need.
    """
    tasks = tasks_for(schedule, txns)
    amount = T.DecimalType(28, 2)
    repaid = (distinct_ledger(txns, types=["REPAYMENT"], by=["loan_id", "txn_date"], tasks=tasks)
              .groupBy("loan_id", "txn_date").agg(F.sum("amount").alias("paid")))
    rows = (schedule.select("loan_id", F.lit(_INSTALMENT).alias("_kind"), "schedule_id", F.col("due_date").alias("day"),
                            (F.col("expected_principal_due") + F.col("expected_interest_due")).cast(amount).alias("_amount"))
            .unionByName(repaid.select("loan_id", F.lit(_REPAID).alias("_kind"), F.col("txn_date").alias("day"),
                                       F.col("paid").cast(amount).alias("_amount")), allowMissingColumns=True)
            .unionByName(loans.select("loan_id", F.lit(_LOAN).alias("_kind")), allowMissingColumns=True)
            .repartition(tasks, "loan_id"))
    first = Window.partitionBy("loan_id").orderBy("_kind", "day", "schedule_id").rowsBetween(Window.unboundedPreceding, 0)
    order = Window.partitionBy("loan_id", "_kind").orderBy("day", "schedule_id")
    largest = (Window.partitionBy("loan_id").orderBy(F.col("total").desc_nulls_last(), "_kind")
               .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_known", F.first("_kind").over(first) == _LOAN)
            .withColumn("total", F.sum("_amount").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next_day", F.lead("day").over(order))
            .filter(F.col("_known") & (F.col("_kind") != _LOAN)).drop("_known", "_amount")
            .withColumn("settled_date", F.min(F.when(F.col("_kind") == _REPAID, F.col("day"))).over(largest)))


def instalment_settlement(loans: DataFrame, schedule: DataFrame, txns: DataFrame) -> DataFrame:
    """Each instalment's settlement date and days late (negative when early, null if never)."""
    return _loan_events(loans, schedule, txns).filter(F.col("_kind") == _INSTALMENT).select(
        "schedule_id", "loan_id", F.col("day").alias("due_date"), wide_money("total", 25).alias("cumulative_due"),
        "settled_date", F.datediff("settled_date", "day").cast("int").alias("days_late"))


def _bucket(days):
    return (F.when(days <= 0, "CURRENT").when(days <= 30, "1-30").when(days <= 60, "31-60")
            .when(days <= 90, "61-90").otherwise("90+"))


def _dates_within(dates: Column, start: Column, end: Column) -> Column:
    """The reporting dates on or after ``start`` and, when ``end`` is not null, before it."""
    return F.filter(dates, lambda d: (d >= start) & (end.isNull() | (d < end)))


def aging_at(loans: DataFrame, schedule: DataFrame, txns: DataFrame, as_of_dates: list[dt.date]) -> DataFrame:
    """Arrears of every loan at each reporting date: ``loan_id, as_of, days_past_due, bucket, amount_past_due``.

    Only repayments dated on or before the reporting date count.  A loan
    appears at a date once it has an instalment due by then.  The reporting
    dates are a short parameter list.  Each instalment and repayment day is
    sent only to the reporting dates it decides: an instalment is the latest
    due one for the dates from its due date to the next instalment's, and
    unsettled for those from its due date to its settlement date; a
    repayment day gives the paid-to-date total for the dates up to the next
    repayment day.  One aggregation per loan and date then gathers them, so
    no rows of a loan are paired with each other.
    """
    dates = F.array(*[date_lit(d) for d in sorted(set(as_of_dates))])
    events = _loan_events(loans, schedule, txns)

    def entry(as_of, due_to_date, unsettled, paid_to_date):
        return F.struct(as_of.alias("as_of"), wide_money(due_to_date, 25).alias("due_to_date"),
                        unsettled.cast("date").alias("unsettled"), wide_money(paid_to_date, 25).alias("paid_to_date"))

    none = F.lit(None)
    latest = _dates_within(dates, F.col("day"), F.col("next_day"))
    instalment = F.concat(
        F.transform(latest, lambda d: entry(d, F.col("total"), none, none)),
        F.transform(_dates_within(dates, F.col("day"), F.col("settled_date")),
                    lambda d: entry(d, none, F.col("day"), none)))
    repayment = F.transform(latest, lambda d: entry(d, none, none, F.col("total")))
    entries = events.select("loan_id", F.explode(F.when(F.col("_kind") == _INSTALMENT, instalment).otherwise(repayment))
                            .alias("_e"))
    agg = (entries.groupBy("loan_id", F.col("_e.as_of").alias("as_of"))
           .agg(F.max("_e.due_to_date").alias("due_to_date"), F.count("_e.due_to_date").alias("_present"),
                F.min("_e.unsettled").alias("oldest_unsettled"), F.max("_e.paid_to_date").alias("paid_to_date"))
           .filter(F.col("_present") > 0))
    days = F.coalesce(F.datediff("as_of", "oldest_unsettled"), F.lit(0)).cast("int")
    return agg.select(
        "loan_id", "as_of", days.alias("days_past_due"), _bucket(days).alias("bucket"),
        wide_money(F.greatest(F.col("due_to_date") - F.coalesce(F.col("paid_to_date"), zero_money()),
                              zero_money()), 25).alias("amount_past_due"))


def delinquency_aging(loans: DataFrame, schedule: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Each loan's arrears at one reporting date, aged into past-due buckets."""
    return aging_at(loans, schedule, txns, [as_of]).drop("as_of")


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def roll_rate_matrix(loans: DataFrame, schedule: DataFrame, txns: DataFrame,
                     first_end: dt.date, last_end: dt.date) -> DataFrame:
    """Loans moving between past-due buckets from one month end to the next."""
    ends = month_ends(first_end, last_end)
    aged = aging_at(loans, schedule, txns, ends).select("loan_id", "as_of", "bucket")
    w = Window.partitionBy("loan_id").orderBy("as_of")
    moves = (aged.withColumn("prev_as_of", F.lag("as_of").over(w))
             .withColumn("from_bucket", F.lag("bucket").over(w))
             .filter(F.col("prev_as_of") == F.last_day(F.add_months("as_of", -1))))
    return (moves.groupBy(F.col("as_of").alias("month_end"), "from_bucket", F.col("bucket").alias("to_bucket"))
            .agg(F.count(F.lit(1)).alias("loans")))


def approx_days_late_quantiles(loans: DataFrame, schedule: DataFrame, txns: DataFrame,
                               accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of days late per due month, from mergeable sketches."""
    s = instalment_settlement(loans, schedule, txns).filter(F.col("days_late").isNotNull())
    q = F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy(month_start("due_date").alias("month")).agg(
        F.count(F.lit(1)).alias("settled"), q.alias("q"))
    return agg.select("month", "settled", *[F.col("q")[i].cast("int").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def closed_loan_underpayment(loans: DataFrame, schedule: DataFrame, txns: DataFrame) -> DataFrame:
    """CLOSED loans whose repayments fall short of everything their schedule asked for."""
    closed = loans.filter(canon("status") == "CLOSED").select("loan_id")
    due = (schedule.groupBy("loan_id")
           .agg(F.sum(F.col("expected_principal_due") + F.col("expected_interest_due")).alias("total_due")))
    repaid = (distinct_ledger(txns, types=["REPAYMENT"]).groupBy("loan_id")
              .agg(F.sum("amount").alias("total_repaid")))
    rows = closed.join(due, "loan_id").join(repaid, "loan_id", "left")
    rows = rows.select("loan_id", wide_money("total_due", 25).alias("total_due"),
                       wide_money(F.coalesce(F.col("total_repaid"), zero_money())).alias("total_repaid"))
    return (rows.filter(F.col("total_repaid") < F.col("total_due"))
            .withColumn("gap", wide_money(F.col("total_due") - F.col("total_repaid"), 26)))


def penalty_coverage_by_month(schedule: DataFrame, txns: DataFrame) -> DataFrame:
    """Per month: late repayment pairs past grace, and how many got a penalty within three days."""
    pairs = late_repayment_pairs(schedule, txns)
    agg = pairs.groupBy(month_start("repayment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("late_pairs"),
        F.count(F.when(F.col("covered"), True)).alias("covered"))
    return agg.withColumn("coverage", F.col("covered").cast("double") / F.col("late_pairs").cast("double"))


def top_late_intermediaries(loans: DataFrame, schedule: DataFrame, txns: DataFrame, top: int = 20) -> DataFrame:
    """The intermediaries with most repayments made past an instalment's grace.

    A repayment on day ``d`` pairs with some instalment whose grace it missed
    exactly when ``d`` is on or after the loan's earliest
    ``due_date + max(grace_days + 1, 0)``, so one threshold per loan replaces
    the fan-out of all pairs.  Repayments are counted per loan and day before
    that threshold is joined on.
    """
    first_late = (schedule.groupBy("loan_id")
                  .agg(F.min(F.date_add("due_date", F.greatest(F.col("grace_days") + 1, F.lit(0))))
                       .alias("first_late")))
    per_day = (distinct_ledger(txns, types=["REPAYMENT"]).groupBy("loan_id", "txn_date")
               .agg(F.count(F.lit(1)).alias("n")))
    rows = (per_day.join(loans.select("loan_id", "intermediary_company_id"), "loan_id")
            .join(first_late, "loan_id", "left"))
    late = F.col("first_late").isNotNull() & (F.col("txn_date") >= F.col("first_late"))
    agg = rows.groupBy("intermediary_company_id").agg(
        F.sum(F.when(late, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("late"),
        F.sum("n").cast("bigint").alias("repayments"))
    best = agg.orderBy(F.col("late").desc(), F.col("intermediary_company_id")).limit(top)
    w = Window.orderBy(F.col("late").desc(), F.col("intermediary_company_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank_no"), "intermediary_company_id",
                       "late", "repayments",
                       (F.col("late").cast("double") / F.col("repayments").cast("double")).alias("late_share"))


def intermediary_settlement_lag(loans: DataFrame, txns: DataFrame) -> DataFrame:
    """How long intermediaries hold money, per month in which it was passed to them.

    For each pass-through: the days to the loan's next repayment, and the days
    to the date by which its repayments have caught up with all pass-throughs so
    far.  Returns ``intermediary_company_id, month, pass_throughs, passed,
    avg_days_to_first, unfollowed, avg_days_to_return, unreturned``.

    Movements are totalled per loan and day first.  A loan's days are then
    sorted twice, by date and by running total, instead of pairing each
    pass-through with every repayment.
    """
    kinds = distinct_ledger(txns, types=["PASS_THROUGH", "REPAYMENT"]).withColumn("_in", F.col("txn_type") == "PASS_THROUGH")
    days = kinds.groupBy("loan_id", "txn_date", "_in").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("loan_id", "_in").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_total", F.sum("amount").over(so_far))
    repaid_on = F.when(~F.col("_in"), F.col("txn_date"))
    # The next repayment day: going back in time, the last one met; on one day, repayments are met first.
    back = Window.partitionBy("loan_id").orderBy(F.col("txn_date").desc(), "_in").rowsBetween(Window.unboundedPreceding, 0)
    # The day of return: going down in totals, the earliest repayment day from the pass-through's own on.
    down = Window.partitionBy("loan_id").orderBy(F.col("_total").desc(), "_in").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_next", F.min(repaid_on).over(back)).withColumn("_caught_up", 
        F.when(F.col("_total") <= 0, F.col("txn_date")).otherwise(F.min(repaid_on).over(down)))
    held = days.filter("_in").select(
        "loan_id", month_start("txn_date").alias("month"), "n", "amount", F.datediff("_next", "txn_date").alias("_first"),
        F.datediff(F.greatest("_caught_up", "txn_date"), "txn_date").alias("_return"), F.col("_caught_up").isNull().alias("_open"))
    held = held.withColumn("_return", F.when(~F.col("_open"), F.col("_return")))

    def mean(c: str) -> Column:
        known = F.when(F.col(c).isNotNull(), F.col("n"))
        return (F.sum(F.col(c) * F.col("n")) / F.sum(known)).cast("double")

    def without(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("n"))), F.lit(0)).cast("bigint")

    return (held.join(loans.select("loan_id", "intermediary_company_id"), "loan_id")
            .groupBy("intermediary_company_id", "month")
            .agg(F.sum("n").alias("pass_throughs"), wide_money(F.sum("amount")).alias("passed"),
                 mean("_first").alias("avg_days_to_first"), without("_first").alias("unfollowed"),
                 mean("_return").alias("avg_days_to_return"), without("_return").alias("unreturned")))


# ---- reference SQL (DuckDB) for the default parameters ---------------------

_CUM_SCHEDULE = """
  SELECT s.schedule_id, s.loan_id, s.due_date,
         CAST(sum(s.expected_principal_due + s.expected_interest_due) OVER (
           PARTITION BY s.loan_id ORDER BY s.due_date, s.schedule_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS cumulative_due
  FROM loan_schedule s WHERE s.loan_id IN (SELECT loan_id FROM loans)"""

_CUM_PAID = f"""
  SELECT loan_id, txn_date, sum(sum(amount)) OVER (PARTITION BY loan_id ORDER BY txn_date) AS cum_paid
  FROM {DISTINCT_LEDGER_SQL} l WHERE txn_type = 'REPAYMENT' GROUP BY loan_id, txn_date"""

INSTALMENT_SETTLEMENT_SQL = f"""
WITH s AS ({_CUM_SCHEDULE}), c AS ({_CUM_PAID}),
h AS (SELECT s.schedule_id, s.loan_id, s.due_date, s.cumulative_due, min(c.txn_date) AS settled_date
      FROM s LEFT JOIN c ON c.loan_id = s.loan_id AND c.cum_paid >= s.cumulative_due
      GROUP BY 1, 2, 3, 4)
SELECT *, CAST(settled_date - due_date AS INTEGER) AS days_late FROM h"""


def aging_sql(as_of_dates: list[str]) -> str:
    """Reference SQL of ``aging_at`` over a list of reporting dates."""
    dates = ", ".join(f"DATE '{d}'" for d in as_of_dates)
    return f"""
WITH s AS ({_CUM_SCHEDULE}), c AS ({_CUM_PAID}),
e AS (SELECT DISTINCT s.loan_id, unnest([{dates}]) AS as_of FROM s),
p AS (SELECT e.loan_id, e.as_of, max(c.cum_paid) AS best_paid, arg_max(c.cum_paid, c.txn_date) AS paid_to_date
      FROM e LEFT JOIN c ON c.loan_id = e.loan_id AND c.txn_date <= e.as_of GROUP BY 1, 2),
i AS (SELECT e.loan_id, e.as_of,
             min(CASE WHEN p.best_paid IS NULL OR s.cumulative_due > p.best_paid THEN s.due_date END) AS oldest,
             arg_max(s.cumulative_due, (s.due_date, s.schedule_id)) AS due_to_date, any_value(p.paid_to_date) AS paid
      FROM e JOIN s ON s.loan_id = e.loan_id AND s.due_date <= e.as_of
      JOIN p ON p.loan_id = e.loan_id AND p.as_of = e.as_of GROUP BY 1, 2),
d AS (SELECT *, CAST(coalesce(as_of - oldest, 0) AS INTEGER) AS days FROM i)
SELECT loan_id, as_of, days AS days_past_due,
       CASE WHEN days <= 0 THEN 'CURRENT' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       CAST(greatest(due_to_date - coalesce(paid, 0), 0) AS DECIMAL(25,2)) AS amount_past_due
FROM d"""


DELINQUENCY_AGING_SQL = f"""
SELECT loan_id, days_past_due, bucket, amount_past_due FROM ({aging_sql(['2026-06-30'])}) a"""

ROLL_RATE_MATRIX_SQL = f"""
WITH a AS ({aging_sql([d.isoformat() for d in month_ends(dt.date(2025, 1, 31), dt.date(2026, 6, 30))])}),
m AS (SELECT loan_id, as_of, bucket, lag(as_of) OVER (PARTITION BY loan_id ORDER BY as_of) AS prev_as_of,
             lag(bucket) OVER (PARTITION BY loan_id ORDER BY as_of) AS from_bucket FROM a)
SELECT as_of AS month_end, from_bucket, bucket AS to_bucket, count(*) AS loans
FROM m WHERE prev_as_of = CAST(last_day(as_of - INTERVAL 1 MONTH) AS DATE) GROUP BY 1, 2, 3"""

CLOSED_LOAN_UNDERPAYMENT_SQL = f"""
WITH d AS (SELECT loan_id, sum(expected_principal_due + expected_interest_due) AS total_due
           FROM loan_schedule GROUP BY loan_id),
r AS (SELECT loan_id, sum(amount) AS total_repaid FROM {DISTINCT_LEDGER_SQL} l
      WHERE txn_type = 'REPAYMENT' GROUP BY loan_id),
x AS (SELECT l.loan_id, CAST(d.total_due AS DECIMAL(25,2)) AS total_due,
             CAST(coalesce(r.total_repaid, 0) AS DECIMAL(24,2)) AS total_repaid
      FROM loans l JOIN d ON d.loan_id = l.loan_id LEFT JOIN r ON r.loan_id = l.loan_id
      WHERE upper(trim(l.status)) = 'CLOSED')
SELECT *, CAST(total_due - total_repaid AS DECIMAL(26,2)) AS gap FROM x WHERE total_repaid < total_due"""

PENALTY_COVERAGE_BY_MONTH_SQL = f"""
WITH p AS ({LATE_PAIRS_SQL.format(day_filter="")})
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS late_pairs, count(*) FILTER (WHERE covered) AS covered,
       CAST(count(*) FILTER (WHERE covered) AS DOUBLE) / count(*) AS coverage
FROM p GROUP BY 1"""

TOP_LATE_INTERMEDIARIES_SQL = f"""
WITH r AS (SELECT t.txn_id, t.loan_id, l.intermediary_company_id,
                  EXISTS (SELECT 1 FROM loan_schedule s WHERE s.loan_id = t.loan_id AND s.due_date <= t.txn_date
                          AND t.txn_date > s.due_date + s.grace_days) AS late
           FROM {DISTINCT_LEDGER_SQL} t JOIN loans l ON l.loan_id = t.loan_id WHERE t.txn_type = 'REPAYMENT'),
a AS (SELECT intermediary_company_id, count(*) FILTER (WHERE late) AS late, count(*) AS repayments
      FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY late DESC, intermediary_company_id) AS INTEGER) AS rank_no,
       intermediary_company_id, late, repayments, CAST(late AS DOUBLE) / repayments AS late_share
FROM a ORDER BY rank_no LIMIT 20"""
