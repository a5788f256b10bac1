"""Interest: schedule pricing, monthly accrual, the accrual merge and range backfill.

Accrual is simple monthly interest on the opening balance.  A month opens from
the closing balance of exactly the previous month, or from the principal when
that month has no row, so a skipped month restarts from the principal.  The
closing balance is the opening less the month's *scheduled* principal, never
below zero; actual repayments play no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import (
    date_lit, money, month_start, monthly_interest, wide_money, zero_money,
)
from lendaudit.functions.columns import interest_sql
from lendaudit.operators.ids import assign_ids
from lendaudit.operators.ledger import active_loans
from lendaudit.sources.schemas import MONEY

Day = str | dt.date

ACCRUAL_COLUMNS = ["accrual_id", "loan_id", "accrual_month", "opening_principal",
                   "interest_accrued", "penalty_accrued", "closing_principal"]
FRESH_COLUMNS = ACCRUAL_COLUMNS[1:]


def schedule_interest(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each instalment's interest priced on the declining balance, against the stored one.

    The balance is the principal less the principal of all the loan's earlier
    instalments (by due date, then id).  The running sum is a window per loan,
    whose size is the loan's number of instalments.
    """
    w = (Window.partitionBy("loan_id").orderBy("due_date", "schedule_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = (schedule.join(loans.select("loan_id", "principal_amount", "interest_rate_annual"), "loan_id")
            .withColumn("earlier", F.coalesce(F.sum("expected_principal_due").over(w), zero_money()))
            .withColumn("balance", wide_money(F.col("principal_amount") - F.col("earlier")))
            .withColumn("computed_interest",
                        wide_money(monthly_interest("balance", "interest_rate_annual"))))
    return rows.select(
        "schedule_id", "loan_id", "due_date", "balance", "computed_interest",
        F.col("expected_interest_due").alias("stored_interest"),
        wide_money(F.col("expected_interest_due") - F.col("computed_interest")).alias("difference"))




def scheduled_principal_by_month(schedule: DataFrame, first: Day, last: Day) -> DataFrame:
    """Per loan and month from ``first`` to ``last``: the month's scheduled principal.

    When two instalments fall in one month, the one with the latest due date
    (then the largest id) counts, as a merge of the month's rows keeps one.
    """
    lo = month_start(date_lit(first))
    hi = F.add_months(month_start(date_lit(last)), 1)
    due = schedule.filter((F.col("due_date") >= lo) & (F.col("due_date") < hi))
    return (due.groupBy("loan_id", month_start("due_date").alias("accrual_month"))
            .agg(F.max_by("expected_principal_due",
                          F.struct("due_date", "schedule_id")).alias("due_principal")))


def opening_balances(loans: DataFrame, accruals: DataFrame, month: Day) -> DataFrame:
    """Active loans with the balance the given month opens from.

    ``base`` is the closing of the stored row of exactly the previous month
    (the largest ``accrual_id`` when several), else the principal.
    """
    m = month_start(date_lit(month))
    prev = (accruals.filter(F.col("accrual_month") == F.add_months(m, -1))
            .groupBy("loan_id")
            .agg(F.max_by("closing_principal", "accrual_id").alias("prev_closing")))
    return (active_loans(loans).select("loan_id", "principal_amount", "interest_rate_annual")
            .join(prev, "loan_id", "left")
            .withColumn("base", F.coalesce(F.col("prev_closing"), F.col("principal_amount"))))


def accrue_month(loans: DataFrame, schedule: DataFrame, accruals: DataFrame, month: Day) -> DataFrame:
    """Opening balance, interest and closing balance of one month for every active loan."""
    m = month_start(date_lit(month))
    base = opening_balances(loans, accruals, month)
    due = scheduled_principal_by_month(schedule, month, month).drop("accrual_month")
    rows = base.join(due, "loan_id", "left")
    opening = money("base")
    return rows.select(
        "loan_id",
        m.alias("accrual_month"),
        opening.alias("opening_principal"),
        money(monthly_interest(opening, "interest_rate_annual")).alias("interest_accrued"),
        zero_money().alias("penalty_accrued"),
        money(F.greatest(opening - F.coalesce(F.col("due_principal"), zero_money()),
                         zero_money())).alias("closing_principal"))


def accrue_range(loans: DataFrame, schedule: DataFrame, accruals: DataFrame,
                 first: Day, last: Day) -> DataFrame:
    """Accrual rows for consecutive months, equal to accruing and merging month by month.

    With ``x_k = base - (due_1 + ... + due_k)``, the month-by-month closing
    ``c_k = max(c_(k-1) - due_k, 0)`` equals ``x_k - min(0, min(x_1..x_k))``,
    so every month comes from running sums and minima over one window per
    loan, whose size is the number of months in the range.
    """
    lo = month_start(date_lit(first))
    hi = month_start(date_lit(last))
    base = opening_balances(loans, accruals, first)
    months = base.withColumn("accrual_month", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))
    due = scheduled_principal_by_month(schedule, first, last)
    rows = (months.join(due, ["loan_id", "accrual_month"], "left")
            .withColumn("due", F.coalesce(F.col("due_principal"), zero_money())))
    w = Window.partitionBy("loan_id").orderBy("accrual_month")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("x", money("base") - F.sum("due").over(upto))
            .withColumn("closing", F.col("x") - F.least(F.min("x").over(upto), F.lit(0)))
            .withColumn("opening", F.coalesce(F.lag("closing").over(w), money("base"))))
    return rows.select(
        "loan_id", "accrual_month",
        money("opening").alias("opening_principal"),
        money(monthly_interest(money("opening"), "interest_rate_annual")).alias("interest_accrued"),
        zero_money().alias("penalty_accrued"),
        money("closing").alias("closing_principal"))


def upsert_accruals(accruals: DataFrame, fresh: DataFrame, buckets: int | None = None) -> DataFrame:
    """Merge fresh accrual rows into the accruals table by loan and month.

    Each fresh row replaces the stored rows of its loan and month with one row
    that keeps the smallest of their ids and has penalty 0.00.  A fresh row
    with no stored match gets a new id above every stored one.  Every other
    stored row is kept unchanged.  Merging the same rows again changes nothing.
    """
    key = ["loan_id", "accrual_month"]
    stored_ids = accruals.groupBy(*key).agg(F.min("accrual_id").alias("accrual_id"))
    matched = fresh.join(stored_ids, key, "left")
    kept = accruals.join(fresh.select(*key), key, "left_anti")
    start = accruals.agg(F.coalesce(F.max("accrual_id"), F.lit(0))).scalar()
    new = assign_ids(matched.filter(F.col("accrual_id").isNull()).drop("accrual_id"),
                     "accrual_id", start, order_by=key, buckets=buckets)
    updated = matched.filter(F.col("accrual_id").isNotNull())
    out = (kept.select(*ACCRUAL_COLUMNS)
           .unionByName(updated.select(*ACCRUAL_COLUMNS))
           .unionByName(new.select(*ACCRUAL_COLUMNS)))
    return out.select(F.col("accrual_id").cast("bigint"), *ACCRUAL_COLUMNS[1:])


def accrual_gaps(accruals: DataFrame) -> DataFrame:
    """Months missing inside each loan's run of stored accruals.

    Months are de-duplicated first, then each month looks at the next stored
    month of its loan; a jump of more than one month yields the months in
    between.  The window per loan is bounded by the calendar.
    """
    months = accruals.select("loan_id", month_start("accrual_month").alias("m")).distinct()
    w = Window.partitionBy("loan_id").orderBy("m")
    nxt = months.withColumn("next_m", F.lead("m").over(w))
    gaps = nxt.filter(F.col("next_m") > F.add_months("m", 1))
    return gaps.select(
        "loan_id",
        F.explode(F.sequence(F.add_months("m", 1), F.add_months("next_m", -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))


def accrual_balance_drift(loans: DataFrame, schedule: DataFrame, accruals: DataFrame) -> DataFrame:
    """Stored accrual rows whose opening differs from the balance the schedule implies.

    The implied balance is the principal less the principal of every
    instalment due before the accrual month, not below zero.  A loan's
    instalments and accrual rows are sorted together by date, an accrual row
    ahead of an instalment due on its first day, and a running sum of
    instalment principal gives each accrual row what was due before it; no
    accrual row is paired with the loan's instalments.
    """
    money = schedule.schema["expected_principal_due"].dataType
    marks = accruals.select("loan_id", "accrual_id", "accrual_month", "opening_principal",
                            F.col("accrual_month").alias("_d"), F.lit(0).alias("_kind"),
                            F.lit(None).cast(money).alias("_p"))
    due = schedule.select("loan_id", F.lit(None).cast("bigint").alias("accrual_id"),
                          F.lit(None).cast("date").alias("accrual_month"),
                          F.lit(None).cast(accruals.schema["opening_principal"].dataType).alias("opening_principal"),
                          F.col("due_date").alias("_d"), F.lit(1).alias("_kind"),
                          F.col("expected_principal_due").alias("_p"))
    w = (Window.partitionBy("loan_id").orderBy("_d", "_kind", "accrual_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    paid_down = (marks.unionByName(due)
                 .withColumn("scheduled_paid", F.coalesce(F.sum("_p").over(w), zero_money()))
                 .filter(F.col("_kind") == 0).drop("_d", "_kind", "_p"))
    rows = paid_down.join(loans.select("loan_id", "principal_amount"), "loan_id")
    rows = rows.withColumn("scheduled_balance", wide_money(
        F.greatest(F.col("principal_amount") - F.col("scheduled_paid"), zero_money())))
    rows = rows.withColumn("drift", wide_money(F.col("opening_principal") - F.col("scheduled_balance")))
    return rows.filter(F.col("drift") != 0).select(
        "accrual_id", "loan_id", "accrual_month", "opening_principal", "scheduled_balance", "drift")


def interest_income_by_lender_month(loans: DataFrame, accruals: DataFrame) -> DataFrame:
    """Stored interest and penalty accruals per lender and month."""
    rows = accruals.join(loans.select("loan_id", "lender_company_id"), "loan_id")
    return (rows.groupBy("lender_company_id", "accrual_month")
            .agg(wide_money(F.sum("interest_accrued")).alias("interest"),
                 wide_money(F.sum("penalty_accrued")).alias("penalty"),
                 F.count(F.lit(1)).alias("row_count")))


def accrual_vs_schedule_interest(schedule: DataFrame, accruals: DataFrame) -> DataFrame:
    """Each loan's accrued interest per month beside that of the instalment due in it.

    Returns ``loan_id, month, accrued_interest, scheduled_interest, difference``
    for every month with either.  Of several accruals in a month the one with
    the largest id counts, of several instalments the latest due one.  Both
    tables are stacked and aggregated once, so neither side needs a join.
    """
    null_money, null_date, null_id = F.lit(None).cast(MONEY), F.lit(None).cast("date"), F.lit(None).cast("bigint")
    accrued = accruals.select("loan_id", month_start("accrual_month").alias("month"), F.col("accrual_id").alias("_a"),
                              F.col("interest_accrued").alias("accrued"), null_date.alias("_due"), null_id.alias("_s"), null_money.alias("scheduled"))
    due = schedule.select("loan_id", month_start("due_date").alias("month"), null_id.alias("_a"), null_money.alias("accrued"),
                          F.col("due_date").alias("_due"), F.col("schedule_id").alias("_s"), F.col("expected_interest_due").alias("scheduled"))
    latest = accrued.unionByName(due).groupBy("loan_id", "month").agg(
        F.max_by("accrued", "_a").alias("accrued_interest"),
        F.max_by("scheduled", F.when(F.col("_s").isNotNull(), F.struct("_due", "_s"))).alias("scheduled_interest"))
    return latest.withColumn("difference", (F.col("accrued_interest") - F.col("scheduled_interest")).cast("decimal(15,2)"))


# ---- reference SQL (DuckDB) for the default dates --------------------------

SCHEDULE_INTEREST_SQL = f"""
WITH s AS (
  SELECT s.*, l.principal_amount, l.interest_rate_annual,
         CAST(l.principal_amount - coalesce(sum(s.expected_principal_due) OVER (
           PARTITION BY s.loan_id ORDER BY s.due_date, s.schedule_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(24,2)) AS balance
  FROM loan_schedule s JOIN loans l ON l.loan_id = s.loan_id),
c AS (SELECT *, CAST({interest_sql("balance", "interest_rate_annual")} AS DECIMAL(24,2)) AS computed FROM s)
SELECT schedule_id, loan_id, due_date, balance, computed AS computed_interest,
       expected_interest_due AS stored_interest,
       CAST(expected_interest_due - computed AS DECIMAL(24,2)) AS difference
FROM c"""


def accrue_month_sql(month: str) -> str:
    """Reference SQL of ``accrue_month`` for the month starting on ``month`` (yyyy-MM-01)."""
    return f"""
WITH prev AS (
  SELECT loan_id, closing_principal AS prev_closing FROM accruals_monthly
  WHERE accrual_month = DATE '{month}' - INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY accrual_id DESC) = 1),
due AS (
  SELECT loan_id, expected_principal_due AS due FROM loan_schedule
  WHERE due_date >= DATE '{month}' AND due_date < DATE '{month}' + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due_date DESC, schedule_id DESC) = 1),
b AS (
  SELECT l.loan_id, l.interest_rate_annual, coalesce(p.prev_closing, l.principal_amount) AS opening,
         coalesce(d.due, 0) AS due
  FROM loans l LEFT JOIN prev p ON p.loan_id = l.loan_id LEFT JOIN due d ON d.loan_id = l.loan_id
  WHERE upper(trim(l.status)) = 'ACTIVE')
SELECT loan_id, DATE '{month}' AS accrual_month, CAST(opening AS DECIMAL(14,2)) AS opening_principal,
       {interest_sql("opening", "interest_rate_annual")} AS interest_accrued,
       CAST(0 AS DECIMAL(14,2)) AS penalty_accrued,
       CAST(greatest(opening - due, 0) AS DECIMAL(14,2)) AS closing_principal
FROM b"""


ACCRUE_MONTH_SQL = accrue_month_sql("2026-06-01")


def upsert_accruals_sql(fresh_sql: str) -> str:
    """Reference SQL of ``upsert_accruals`` for the fresh rows a query gives."""
    return f"""
WITH fresh AS ({fresh_sql}),
ids AS (SELECT loan_id, accrual_month, min(accrual_id) AS accrual_id FROM accruals_monthly GROUP BY 1, 2),
kept AS (SELECT a.* FROM accruals_monthly a
         WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.loan_id = a.loan_id AND f.accrual_month = a.accrual_month)),
upd AS (SELECT i.accrual_id, f.* FROM fresh f JOIN ids i USING (loan_id, accrual_month)),
new AS (SELECT (SELECT coalesce(max(accrual_id), 0) FROM accruals_monthly)
               + row_number() OVER (ORDER BY f.loan_id, f.accrual_month) AS accrual_id, f.*
        FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.loan_id = f.loan_id
                                       AND i.accrual_month = f.accrual_month))
SELECT accrual_id, loan_id, accrual_month, opening_principal, interest_accrued, penalty_accrued,
       closing_principal FROM kept
UNION ALL SELECT accrual_id, loan_id, accrual_month, opening_principal, interest_accrued, penalty_accrued,
       closing_principal FROM upd
UNION ALL SELECT accrual_id, loan_id, accrual_month, opening_principal, interest_accrued, penalty_accrued,
       closing_principal FROM new"""


UPSERT_ACCRUALS_SQL = upsert_accruals_sql(ACCRUE_MONTH_SQL)

# The month-by-month recurrence, stated directly as a recursive query.
ACCRUE_RANGE_SQL = f"""
WITH RECURSIVE
prev AS (
  SELECT loan_id, closing_principal AS prev_closing FROM accruals_monthly
  WHERE accrual_month = DATE '2025-12-01'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY accrual_id DESC) = 1),
due AS (
  SELECT loan_id, CAST(date_trunc('month', due_date) AS DATE) AS m, expected_principal_due AS due
  FROM loan_schedule WHERE due_date >= DATE '2026-01-01' AND due_date < DATE '2027-01-01'
  QUALIFY row_number() OVER (PARTITION BY loan_id, date_trunc('month', due_date)
                             ORDER BY due_date DESC, schedule_id DESC) = 1),
base AS (
  SELECT l.loan_id, l.interest_rate_annual, CAST(coalesce(p.prev_closing, l.principal_amount) AS DECIMAL(14,2)) AS opening
  FROM loans l LEFT JOIN prev p ON p.loan_id = l.loan_id WHERE upper(trim(l.status)) = 'ACTIVE'),
r(loan_id, rate, m, opening, closing) AS (
  SELECT b.loan_id, b.interest_rate_annual, DATE '2026-01-01', b.opening,
         CAST(greatest(b.opening - coalesce(d.due, 0), 0) AS DECIMAL(14,2))
  FROM base b LEFT JOIN due d ON d.loan_id = b.loan_id AND d.m = DATE '2026-01-01'
  UNION ALL
  SELECT r.loan_id, r.rate, CAST(r.m + INTERVAL 1 MONTH AS DATE), r.closing,
         CAST(greatest(r.closing - coalesce(d.due, 0), 0) AS DECIMAL(14,2))
  FROM r LEFT JOIN due d ON d.loan_id = r.loan_id AND d.m = CAST(r.m + INTERVAL 1 MONTH AS DATE)
  WHERE r.m < DATE '2026-12-01')
SELECT loan_id, m AS accrual_month, opening AS opening_principal,
       {interest_sql("opening", "rate")} AS interest_accrued,
       CAST(0 AS DECIMAL(14,2)) AS penalty_accrued, closing AS closing_principal
FROM r"""

ACCRUAL_GAPS_SQL = """
WITH m AS (SELECT DISTINCT loan_id, accrual_month AS m FROM accruals_monthly),
n AS (SELECT loan_id, m, lead(m) OVER (PARTITION BY loan_id ORDER BY m) AS next_m FROM m)
SELECT loan_id, CAST(g AS DATE) AS missing_month
FROM n, generate_series(m + INTERVAL 1 MONTH, next_m - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(g)
WHERE next_m > m + INTERVAL 1 MONTH"""

ACCRUAL_BALANCE_DRIFT_SQL = """
WITH paid AS (
  SELECT a.accrual_id, coalesce(sum(s.expected_principal_due), 0) AS scheduled_paid
  FROM accruals_monthly a LEFT JOIN loan_schedule s ON s.loan_id = a.loan_id AND s.due_date < a.accrual_month
  GROUP BY a.accrual_id),
r AS (
  SELECT a.accrual_id, a.loan_id, a.accrual_month, a.opening_principal,
         CAST(greatest(l.principal_amount - p.scheduled_paid, 0) AS DECIMAL(24,2)) AS scheduled_balance
  FROM accruals_monthly a JOIN loans l ON l.loan_id = a.loan_id JOIN paid p ON p.accrual_id = a.accrual_id)
SELECT accrual_id, loan_id, accrual_month, opening_principal, scheduled_balance,
       CAST(opening_principal - scheduled_balance AS DECIMAL(24,2)) AS drift
FROM r WHERE opening_principal <> scheduled_balance"""

INTEREST_INCOME_BY_LENDER_MONTH_SQL = """
SELECT l.lender_company_id, a.accrual_month, CAST(sum(a.interest_accrued) AS DECIMAL(24,2)) AS interest,
       CAST(sum(a.penalty_accrued) AS DECIMAL(24,2)) AS penalty, count(*) AS row_count
FROM accruals_monthly a JOIN loans l ON l.loan_id = a.loan_id
GROUP BY l.lender_company_id, a.accrual_month"""


ACCRUAL_VS_SCHEDULE_INTEREST_SQL = """
WITH a AS (
  SELECT loan_id, CAST(date_trunc('month', accrual_month) AS DATE) AS month, arg_max(interest_accrued, accrual_id) AS accrued
  FROM accruals_monthly GROUP BY ALL),
s AS (
  SELECT loan_id, CAST(date_trunc('month', due_date) AS DATE) AS month, expected_interest_due AS scheduled
  FROM loan_schedule
  QUALIFY row_number() OVER (PARTITION BY loan_id, date_trunc('month', due_date) ORDER BY due_date DESC, schedule_id DESC) = 1)
SELECT loan_id, month, accrued AS accrued_interest, scheduled AS scheduled_interest,
       CAST(accrued - scheduled AS DECIMAL(15,2)) AS difference
FROM a FULL JOIN s USING (loan_id, month)"""
