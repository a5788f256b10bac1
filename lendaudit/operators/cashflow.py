"""Cash-flow analytics over the whole ledger: per loan, day, month, party and type.

All of them count a transaction once (rows sharing a ``txn_id`` are copies)
and aggregate before any join, so a loan or company with a large share of the
rows costs one partial row per task in each shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import CENT, canon, date_lit, month_start, utc_date, wide_money, zero_money
from lendaudit.operators.ledger import DISTINCT_LEDGER_SQL, active_loans, distinct_ledger
from lendaudit.operators.reports import SCHEDULE_VS_PAID_SQL, loan_cash_totals, schedule_vs_paid
from lendaudit.operators.skew import balanced_join, hot_keys, tasks_for

Day = str | dt.date


def _zero_if_null(c: str, precision: int = 24):
    return wide_money(F.coalesce(F.col(c), zero_money()), precision)


def loan_cash_timeline(txns: DataFrame) -> DataFrame:
    """Each loan's daily movements by kind and its running repaid total.

    Rows are first summed per loan and day, so the running-total window per
    loan holds at most one row per calendar day.
    """
    tasks = tasks_for(txns)
    daily = distinct_ledger(txns, by=["loan_id", "txn_date"], tasks=tasks).groupBy("loan_id", "txn_date").agg(
        *[F.sum(F.when(F.col("txn_type") == t, F.col("amount"))).alias(n)
          for t, n in [("DISBURSEMENT", "disbursed"), ("PASS_THROUGH", "passed"),
                       ("REPAYMENT", "repaid"), ("PENALTY", "penalties")]])
    daily = daily.select("loan_id", "txn_date", *[_zero_if_null(c).alias(c) for c in
                                                  ["disbursed", "passed", "repaid", "penalties"]])
    w = Window.partitionBy("loan_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.repartition(tasks, "loan_id").withColumn("repaid_to_date", wide_money(F.sum("repaid").over(w)))


def monthly_cashflow_by_type(txns: DataFrame) -> DataFrame:
    """Count and total of ledger movements per calendar month and type."""
    return (distinct_ledger(txns)
            .groupBy(month_start("txn_date").alias("month"), "txn_type")
            .agg(F.count(F.lit(1)).alias("row_count"), wide_money(F.sum("amount")).alias("amount")))


def counterparty_flow_totals(txns: DataFrame) -> DataFrame:
    """Money moved per payer, payee and type, over all loans and dates."""
    return (distinct_ledger(txns)
            .groupBy("from_company_id", "to_company_id", "txn_type")
            .agg(F.count(F.lit(1)).alias("row_count"), wide_money(F.sum("amount")).alias("amount")))


def company_net_position(companies: DataFrame, txns: DataFrame) -> DataFrame:
    """Each company's money received, paid out and net over the whole ledger.

    Every row of the ledger gives two moves, an inflow of its payee and an
    outflow of its payer, which are summed in one aggregation.
    """
    moves = distinct_ledger(txns).select(F.inline(F.array(
        F.struct(F.col("to_company_id").alias("company_id"), F.col("amount").alias("inflow"), zero_money().alias("outflow")),
        F.struct(F.col("from_company_id").alias("company_id"), zero_money().alias("inflow"), F.col("amount").alias("outflow")))))
    sums = moves.groupBy("company_id").agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    out = companies.select("company_id", "role").join(sums, "company_id", "left")
    out = out.select("company_id", "role", _zero_if_null("inflow").alias("inflow"),
                     _zero_if_null("outflow").alias("outflow"))
    return out.withColumn("net", wide_money(F.col("inflow") - F.col("outflow"), 25))


def posting_lag_by_month(txns: DataFrame, late_after_days: int = 3) -> DataFrame:
    """How many days after its transaction date each ledger row was recorded, per month."""
    lagged = distinct_ledger(txns).withColumn("lag", F.datediff(utc_date("created_at"), F.col("txn_date")))
    return (lagged.groupBy(month_start("txn_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("lag") > late_after_days, True)).alias("late_rows"),
                 F.count(F.when(F.col("lag") < 0, True)).alias("early_rows"),
                 F.max("lag").cast("int").alias("max_lag")))


def pass_through_totals(loans: DataFrame, txns: DataFrame) -> DataFrame:
    """Per loan in ``loans``: disbursed and passed over all dates, 0.00 when none."""
    totals = loan_cash_totals(txns, types=["DISBURSEMENT", "PASS_THROUGH"])
    out = loans.select("loan_id", "external_ref").join(totals, "loan_id", "left")
    return out.select("loan_id", "external_ref",
                      _zero_if_null("total_disbursed").alias("disbursed"),
                      _zero_if_null("total_passed_through").alias("passed"))


def pass_through_reconciliation(loans: DataFrame, txns: DataFrame) -> DataFrame:
    """Every loan classed by how its pass-throughs compare with its disbursements."""
    t = pass_through_totals(loans, txns)
    d, p = F.col("disbursed"), F.col("passed")
    state = (F.when((d == 0) & (p == 0), "NONE").when(d == 0, "NO_DISBURSEMENT")
             .when(p == 0, "MISSING").when(p < d, "SHORT").when(p > d, "OVER").otherwise("MATCHED"))
    return t.select("loan_id", "disbursed", "passed", wide_money(d - p, 25).alias("gap"),
                    state.alias("state"))


def top_shortfall_loans(loans: DataFrame, txns: DataFrame, top: int = 100) -> DataFrame:
    """The loans with the largest pass-through shortfall over the whole ledger.

    The limit is the report's purpose.  Spark plans the ordered limit as a
    per-task top-k followed by a merge of those few rows.
    """
    t = pass_through_totals(loans, txns).withColumn("shortfall", wide_money(F.col("disbursed") - F.col("passed"), 25))
    best = t.filter(F.col("shortfall") > 0).orderBy(F.col("shortfall").desc(), F.col("loan_id")).limit(top)
    w = Window.orderBy(F.col("shortfall").desc(), F.col("loan_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank_no"), "loan_id", "external_ref",
                       "disbursed", "passed", "shortfall")


def intermediary_pass_through_rate(loans: DataFrame, txns: DataFrame) -> DataFrame:
    """Per intermediary: money disbursed on its loans against money passed through to it."""
    totals = loan_cash_totals(txns, types=["DISBURSEMENT", "PASS_THROUGH"])
    rows = loans.select("loan_id", "intermediary_company_id").join(totals, "loan_id", "left")
    agg = rows.groupBy("intermediary_company_id").agg(
        F.count(F.lit(1)).alias("loans"),
        _zero_sum("total_disbursed").alias("disbursed"),
        _zero_sum("total_passed_through").alias("passed"))
    ratio = F.when(F.col("disbursed") == 0, F.lit(None).cast("double")).otherwise(
        F.col("passed").cast("double") / F.col("disbursed").cast("double"))
    return agg.withColumn("pass_ratio", ratio)


def _zero_sum(c: str):
    return wide_money(F.coalesce(F.sum(c), zero_money()))


def lender_exposure(loans: DataFrame) -> DataFrame:
    """Count and principal of each lender's loans by canonical status."""
    return (loans.groupBy("lender_company_id", canon("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("loans"), wide_money(F.sum("principal_amount")).alias("principal")))


def upcoming_dues_by_lender(loans: DataFrame, schedule: DataFrame, first: Day, last: Day) -> DataFrame:
    """Instalments of active loans due in a span, per lender and week (from Monday)."""
    due = schedule.filter(F.col("due_date").between(date_lit(first), date_lit(last)))
    rows = due.join(active_loans(loans).select("loan_id", "lender_company_id"), "loan_id")
    return (rows.groupBy("lender_company_id", F.to_date(F.date_trunc("week", "due_date")).alias("week"))
            .agg(F.count(F.lit(1)).alias("instalments"),
                 wide_money(F.sum("expected_principal_due")).alias("principal"),
                 wide_money(F.sum("expected_interest_due")).alias("interest")))


# Expected payer and payee of each movement type, as loan party columns.
DIRECTIONS = {
    "DISBURSEMENT": ("lender_company_id", "borrower_company_id"),
    "PASS_THROUGH": ("borrower_company_id", "intermediary_company_id"),
    "REPAYMENT": ("intermediary_company_id", "lender_company_id"),
    "PENALTY": ("intermediary_company_id", "lender_company_id"),
}


def flow_direction_check(loans: DataFrame, txns: DataFrame, target_tasks: int | None = None) -> DataFrame:
    """Ledger rows whose payer or payee is not the loan's party for that kind of movement.

    The per-row join to ``loans`` is balanced, so a loan with a large share of
    the ledger is spread over several tasks.
    """
    rows = distinct_ledger(txns, types=list(DIRECTIONS)).select(
        "txn_id", "loan_id", "txn_type", "from_company_id", "to_company_id")
    parties = loans.select("loan_id", "lender_company_id", "borrower_company_id", "intermediary_company_id")
    hot = hot_keys(txns.select("loan_id"), ["loan_id"], target_tasks)
    joined = balanced_join(rows, parties, ["loan_id"], spread=F.xxhash64("txn_id"), hot=hot)
    exp_from = F.coalesce(*[F.when(F.col("txn_type") == t, F.col(a)) for t, (a, _) in DIRECTIONS.items()])
    exp_to = F.coalesce(*[F.when(F.col("txn_type") == t, F.col(b)) for t, (_, b) in DIRECTIONS.items()])
    out = joined.select("txn_id", "loan_id", "txn_type", "from_company_id", "to_company_id",
                        exp_from.alias("expected_from"), exp_to.alias("expected_to"))
    return out.filter(~F.col("from_company_id").eqNullSafe(F.col("expected_from"))
                      | ~F.col("to_company_id").eqNullSafe(F.col("expected_to")))


def loan_investigation_summary(loans: DataFrame, schedule: DataFrame, txns: DataFrame,
                               findings: DataFrame, as_of: Day) -> DataFrame:
    """One row per loan joining cash totals, schedule status and earlier findings.

    Each part is aggregated to one row per loan before the joins.
    """
    totals = loan_cash_totals(txns)
    last_rep = (distinct_ledger(txns, types=["REPAYMENT"]).groupBy("loan_id")
                .agg(F.max("txn_date").alias("last_repayment")))
    svp = schedule_vs_paid(schedule, loans, txns).filter(F.col("due_date") <= date_lit(as_of))
    sched = svp.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("instalments_due"),
        F.count(F.when(F.col("actual_paid") + F.lit(CENT) < F.col("expected_due"),
                       True)).alias("instalments_short"))
    nfind = findings.groupBy("loan_id").agg(F.count(F.lit(1)).alias("findings"))
    out = (loans.select("loan_id", "external_ref", "status")
           .join(totals, "loan_id", "left").join(sched, "loan_id", "left")
           .join(last_rep, "loan_id", "left").join(nfind, "loan_id", "left"))
    return out.select(
        "loan_id", "external_ref", "status",
        _zero_if_null("total_disbursed").alias("total_disbursed"),
        _zero_if_null("total_repaid").alias("total_repaid"),
        F.coalesce(F.col("instalments_due"), F.lit(0)).cast("bigint").alias("instalments_due"),
        F.coalesce(F.col("instalments_short"), F.lit(0)).cast("bigint").alias("instalments_short"),
        "last_repayment",
        F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings"))


def company_statements(txns: DataFrame) -> DataFrame:
    """Every company's movements with the balance after each: an account statement per company.

    A transaction appears once for its payer, with the amount taken off, and
    once for its payee; a company that pays itself has one row with 0.00.
    Balances follow the date, then the transaction id.

    A large company takes part in a big share of all rows.  Its balance is
    first carried from day to day, over one row per calendar day, and then
    within each day, so no task sorts all of its rows.
    """
    payer, payee, amount = F.col("from_company_id"), F.col("to_company_id"), F.col("amount").cast("decimal(15,2)")

    def side(company: Column, other: Column, change: Column) -> Column:
        return F.struct(company.alias("company_id"), other.alias("other_company_id"), change.cast("decimal(15,2)").alias("change"))

    sides = F.when(payer.eqNullSafe(payee), F.array(side(payer, payee, F.lit(0)))).otherwise(
        F.array(side(payer, payee, -amount), side(payee, payer, amount)))
    rows = (distinct_ledger(txns).select("txn_id", "txn_date", "txn_type", F.explode(sides).alias("_s"))
            .select("txn_id", "txn_date", "txn_type", "_s.*").filter("company_id is not null"))
    before = Window.partitionBy("company_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("company_id", "txn_date").agg(F.sum("change").alias("_day"))
    days = days.select("company_id", "txn_date", F.coalesce(F.sum("_day").over(before), zero_money()).alias("_before"))
    within = Window.partitionBy("company_id", "txn_date").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(days, ["company_id", "txn_date"]).select(
        "company_id", "txn_id", "txn_date", "txn_type", "other_company_id", "change",
        wide_money(F.col("_before") + F.sum("change").over(within), 25).alias("balance"))


def vintage_repayment_curves(loans: DataFrame, schedule: DataFrame, txns: DataFrame, last_month: Day) -> DataFrame:
    """How the loans of each starting month pay back as they age, beside what their schedules asked for.

    One row per starting month and age in months, up to ``last_month``, with
    totals to date.  Repayments are summed per loan and day before they meet
    the loans; what is carried from age to age is one row per month of each group.
    """
    last = month_start(date_lit(last_month))
    started = loans.select("loan_id", month_start("start_date").alias("start_month"), "principal_amount").filter(F.col("start_month") <= last)
    groups = started.groupBy("start_month").agg(F.count(F.lit(1)).alias("loans"), wide_money(F.sum("principal_amount")).alias("principal"))

    def months(since: Column, until: Column) -> Column:
        return ((F.year(until) - F.year(since)) * 12 + F.month(until) - F.month(since)).cast("int")

    ages = groups.select("*", F.explode(F.sequence(F.lit(0), months(F.col("start_month"), last))).alias("age_months"))
    tasks = tasks_for(schedule, txns)
    due = schedule.select("loan_id", month_start("due_date").alias("month"),
                          (F.col("expected_principal_due") + F.col("expected_interest_due")).alias("due"))
    repaid = (distinct_ledger(txns, types=["REPAYMENT"], by=["loan_id", "txn_date"], tasks=tasks)
              .groupBy("loan_id", "txn_date").agg(F.sum("amount").cast("decimal(24,2)").alias("repaid"))
              .select("loan_id", month_start("txn_date").alias("month"), "repaid"))
    moved = due.unionByName(repaid, allowMissingColumns=True).filter(F.col("month") <= last)
    by_age = (moved.repartition(tasks, "loan_id")
              .join(started.select("loan_id", "start_month").repartition(tasks, "loan_id"), "loan_id")
              .groupBy("start_month", F.greatest(months(F.col("start_month"), F.col("month")), F.lit(0)).alias("age_months"))
              .agg(F.sum("due").alias("due"), F.sum("repaid").alias("repaid")))
    to_date = Window.partitionBy("start_month").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    return ages.join(by_age, ["start_month", "age_months"], "left").select(
        "start_month", "age_months", "loans", "principal",
        wide_money(F.coalesce(F.sum("due").over(to_date), zero_money()), 25).alias("due_to_date"),
        wide_money(F.coalesce(F.sum("repaid").over(to_date), zero_money())).alias("repaid_to_date"))


# ---- reference SQL (DuckDB) ------------------------------------------------

_L = DISTINCT_LEDGER_SQL

LOAN_CASH_TIMELINE_SQL = f"""
WITH d AS (
  SELECT loan_id, txn_date,
         CAST(coalesce(sum(CASE WHEN txn_type = 'DISBURSEMENT' THEN amount END), 0) AS DECIMAL(24,2)) AS disbursed,
         CAST(coalesce(sum(CASE WHEN txn_type = 'PASS_THROUGH' THEN amount END), 0) AS DECIMAL(24,2)) AS passed,
         CAST(coalesce(sum(CASE WHEN txn_type = 'REPAYMENT' THEN amount END), 0) AS DECIMAL(24,2)) AS repaid,
         CAST(coalesce(sum(CASE WHEN txn_type = 'PENALTY' THEN amount END), 0) AS DECIMAL(24,2)) AS penalties
  FROM {_L} l GROUP BY loan_id, txn_date)
SELECT *, CAST(sum(repaid) OVER (PARTITION BY loan_id ORDER BY txn_date) AS DECIMAL(24,2)) AS repaid_to_date FROM d"""

MONTHLY_CASHFLOW_BY_TYPE_SQL = f"""
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, txn_type, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(24,2)) AS amount
FROM {_L} l GROUP BY 1, 2"""

COUNTERPARTY_FLOW_TOTALS_SQL = f"""
SELECT from_company_id, to_company_id, txn_type, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(24,2)) AS amount
FROM {_L} l GROUP BY 1, 2, 3"""

COMPANY_NET_POSITION_SQL = f"""
WITH i AS (SELECT to_company_id AS company_id, sum(amount) AS inflow FROM {_L} l GROUP BY 1),
o AS (SELECT from_company_id AS company_id, sum(amount) AS outflow FROM {_L} l GROUP BY 1)
SELECT c.company_id, c.role, CAST(coalesce(i.inflow, 0) AS DECIMAL(24,2)) AS inflow,
       CAST(coalesce(o.outflow, 0) AS DECIMAL(24,2)) AS outflow,
       CAST(coalesce(i.inflow, 0) - coalesce(o.outflow, 0) AS DECIMAL(25,2)) AS net
FROM companies c LEFT JOIN i ON i.company_id = c.company_id LEFT JOIN o ON o.company_id = c.company_id"""

POSTING_LAG_BY_MONTH_SQL = f"""
WITH r AS (SELECT txn_date, CAST(CAST(created_at AT TIME ZONE 'UTC' AS DATE) - txn_date AS INTEGER) AS lag FROM {_L} l)
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE lag > 3) AS late_rows, count(*) FILTER (WHERE lag < 0) AS early_rows,
       max(lag) AS max_lag
FROM r GROUP BY 1"""

_PT = f"""
WITH t AS (SELECT loan_id, sum(CASE WHEN txn_type = 'DISBURSEMENT' THEN amount END) AS d,
                  sum(CASE WHEN txn_type = 'PASS_THROUGH' THEN amount END) AS p FROM {_L} l GROUP BY loan_id),
x AS (SELECT l.loan_id, l.external_ref, CAST(coalesce(t.d, 0) AS DECIMAL(24,2)) AS disbursed,
             CAST(coalesce(t.p, 0) AS DECIMAL(24,2)) AS passed
      FROM loans l LEFT JOIN t ON t.loan_id = l.loan_id)"""

PASS_THROUGH_RECONCILIATION_SQL = _PT + """
SELECT loan_id, disbursed, passed, CAST(disbursed - passed AS DECIMAL(25,2)) AS gap,
       CASE WHEN disbursed = 0 AND passed = 0 THEN 'NONE' WHEN disbursed = 0 THEN 'NO_DISBURSEMENT'
            WHEN passed = 0 THEN 'MISSING' WHEN passed < disbursed THEN 'SHORT'
            WHEN passed > disbursed THEN 'OVER' ELSE 'MATCHED' END AS state
FROM x"""

TOP_SHORTFALL_LOANS_SQL = _PT + """
SELECT CAST(row_number() OVER (ORDER BY disbursed - passed DESC, loan_id) AS INTEGER) AS rank_no, loan_id,
       external_ref, disbursed, passed, CAST(disbursed - passed AS DECIMAL(25,2)) AS shortfall
FROM x WHERE disbursed - passed > 0
ORDER BY rank_no LIMIT 100"""

INTERMEDIARY_PASS_THROUGH_RATE_SQL = f"""
WITH t AS (SELECT loan_id, sum(CASE WHEN txn_type = 'DISBURSEMENT' THEN amount END) AS d,
                  sum(CASE WHEN txn_type = 'PASS_THROUGH' THEN amount END) AS p FROM {_L} l GROUP BY loan_id),
a AS (SELECT l.intermediary_company_id, count(*) AS loans, CAST(coalesce(sum(t.d), 0) AS DECIMAL(24,2)) AS disbursed,
             CAST(coalesce(sum(t.p), 0) AS DECIMAL(24,2)) AS passed
      FROM loans l LEFT JOIN t ON t.loan_id = l.loan_id GROUP BY 1)
SELECT *, CASE WHEN disbursed = 0 THEN NULL ELSE CAST(passed AS DOUBLE) / CAST(disbursed AS DOUBLE) END AS pass_ratio
FROM a"""

LENDER_EXPOSURE_SQL = """
SELECT lender_company_id, upper(trim(status)) AS status, count(*) AS loans,
       CAST(sum(principal_amount) AS DECIMAL(24,2)) AS principal
FROM loans GROUP BY 1, 2"""

UPCOMING_DUES_BY_LENDER_SQL = """
SELECT l.lender_company_id, CAST(date_trunc('week', s.due_date) AS DATE) AS week, count(*) AS instalments,
       CAST(sum(s.expected_principal_due) AS DECIMAL(24,2)) AS principal,
       CAST(sum(s.expected_interest_due) AS DECIMAL(24,2)) AS interest
FROM loan_schedule s JOIN loans l ON l.loan_id = s.loan_id
WHERE s.due_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-30' AND upper(trim(l.status)) = 'ACTIVE'
GROUP BY 1, 2"""

FLOW_DIRECTION_CHECK_SQL = f"""
WITH x AS (
  SELECT t.txn_id, t.loan_id, t.txn_type, t.from_company_id, t.to_company_id,
         CASE t.txn_type WHEN 'DISBURSEMENT' THEN l.lender_company_id WHEN 'PASS_THROUGH' THEN l.borrower_company_id
              ELSE l.intermediary_company_id END AS expected_from,
         CASE t.txn_type WHEN 'DISBURSEMENT' THEN l.borrower_company_id WHEN 'PASS_THROUGH'
              THEN l.intermediary_company_id ELSE l.lender_company_id END AS expected_to
  FROM {_L} t JOIN loans l ON l.loan_id = t.loan_id
  WHERE t.txn_type IN ('DISBURSEMENT', 'PASS_THROUGH', 'REPAYMENT', 'PENALTY'))
SELECT * FROM x WHERE from_company_id IS DISTINCT FROM expected_from OR to_company_id IS DISTINCT FROM expected_to"""

LOAN_INVESTIGATION_SUMMARY_SQL = f"""
WITH t AS (SELECT loan_id, sum(CASE WHEN txn_type = 'DISBURSEMENT' THEN amount END) AS d,
                  sum(CASE WHEN txn_type = 'REPAYMENT' THEN amount END) AS r,
                  max(CASE WHEN txn_type = 'REPAYMENT' THEN txn_date END) AS last_repayment
           FROM {_L} l GROUP BY loan_id),
svp AS ({SCHEDULE_VS_PAID_SQL}),
s AS (SELECT loan_id, count(*) AS due, count(*) FILTER (WHERE actual_paid + 0.01 < expected_due) AS short
      FROM svp WHERE due_date <= DATE '2026-06-30' GROUP BY loan_id),
f AS (SELECT loan_id, count(*) AS n FROM audit_findings GROUP BY loan_id)
SELECT l.loan_id, l.external_ref, l.status, CAST(coalesce(t.d, 0) AS DECIMAL(24,2)) AS total_disbursed,
       CAST(coalesce(t.r, 0) AS DECIMAL(24,2)) AS total_repaid, coalesce(s.due, 0) AS instalments_due,
       coalesce(s.short, 0) AS instalments_short, t.last_repayment, coalesce(f.n, 0) AS findings
FROM loans l LEFT JOIN t ON t.loan_id = l.loan_id LEFT JOIN s ON s.loan_id = l.loan_id
LEFT JOIN f ON f.loan_id = l.loan_id"""


COMPANY_STATEMENTS_SQL = f"""
WITH t AS (SELECT * FROM {DISTINCT_LEDGER_SQL}),
s AS (
  SELECT to_company_id AS company_id, txn_id, txn_date, txn_type, from_company_id AS other_company_id,
         CASE WHEN from_company_id = to_company_id THEN 0 ELSE amount END AS change FROM t
  UNION ALL
  SELECT from_company_id, txn_id, txn_date, txn_type, to_company_id, -amount FROM t WHERE from_company_id <> to_company_id)
SELECT company_id, txn_id, txn_date, txn_type, other_company_id, CAST(change AS DECIMAL(15,2)) AS change,
       CAST(sum(change) OVER (PARTITION BY company_id ORDER BY txn_date, txn_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(25,2)) AS balance
FROM s"""

VINTAGE_REPAYMENT_CURVES_SQL = f"""
WITH g AS (SELECT loan_id, date_trunc('month', start_date) AS start_month, principal_amount FROM loans),
a AS (
  SELECT start_month, count(*) AS loans, sum(principal_amount) AS principal,
         unnest(generate_series(0, datediff('month', start_month, DATE '2026-06-01'))) AS age FROM g GROUP BY start_month)
SELECT CAST(a.start_month AS DATE) AS start_month, CAST(age AS INTEGER) AS age_months, loans, CAST(principal AS DECIMAL(24,2)) AS principal,
  CAST(coalesce((SELECT sum(expected_principal_due + expected_interest_due) FROM loan_schedule s JOIN g USING (loan_id)
    WHERE g.start_month = a.start_month AND s.due_date < a.start_month + to_months(CAST(age + 1 AS INTEGER))), 0) AS DECIMAL(25,2)) AS due_to_date,
  CAST(coalesce((SELECT sum(amount) FROM {DISTINCT_LEDGER_SQL} t JOIN g USING (loan_id) WHERE txn_type = 'REPAYMENT'
    AND g.start_month = a.start_month AND t.txn_date < a.start_month + to_months(CAST(age + 1 AS INTEGER))), 0) AS DECIMAL(24,2)) AS repaid_to_date
FROM a"""
