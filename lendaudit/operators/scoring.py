"""Learned and statistical scores: default risk, repayment delay, unusual ledger rows.

Features are built with DataFrame aggregations per loan (map-side combined),
and the models are Spark ML estimators, trained and applied on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import canon, date_lit, utc_date
from lendaudit.operators.cashflow import DIRECTIONS
from lendaudit.operators.ledger import distinct_ledger
from lendaudit.operators.settlement import instalment_settlement
from lendaudit.operators.skew import balanced_join, hot_keys, tasks_for

RISK_FEATURES = ["log_principal", "rate", "term", "paid_ratio", "n_repayments", "n_penalties",
                 "short_instalments", "days_since_last_repayment", "pass_ratio", "late_instalments"]


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def default_risk_features(loans: DataFrame, schedule: DataFrame, txns: DataFrame, early: int = 3) -> DataFrame:
    """Per loan with at least ``early`` instalments: features known at the ``early``-th due date.

    Only the loan's own terms and schedule and ledger rows dated on or before
    that cut date are used; the status is not a feature.  Adds ``label``:
    1 for DEFAULT, 0 for CLOSED, null otherwise.
    """
    w = Window.partitionBy("loan_id").orderBy("due_date", "schedule_id")
    ranked = schedule.withColumn("_n", F.row_number().over(w))
    cut = ranked.filter(F.col("_n") == early).select("loan_id", F.col("due_date").alias("cut_date"))
    base = loans.select("loan_id", "principal_amount", "interest_rate_annual", "term_months", "status").join(cut, "loan_id")
    sched = schedule.join(cut, "loan_id").filter(F.col("due_date") <= F.col("cut_date"))
    # The ledger is summed per loan, day and type before it meets the cut
    # dates, so a loan with many rows brings at most a few rows per day.
    per_day = (distinct_ledger(txns).groupBy("loan_id", "txn_date", "txn_type")
               .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    ledger = per_day.join(cut, "loan_id").filter(F.col("txn_date") <= F.col("cut_date"))
    daily = (ledger.filter(F.col("txn_type") == "REPAYMENT").groupBy("loan_id", "txn_date")
             .agg(F.sum("amount").alias("paid")))
    on_due = (sched.join(daily.withColumnRenamed("txn_date", "due_date"), ["loan_id", "due_date"], "left")
              .groupBy("loan_id").agg(
                  F.sum(F.col("expected_principal_due") + F.col("expected_interest_due")).alias("due_to_cut"),
                  F.count(F.when(F.coalesce(F.col("paid"), F.lit(0)) + F.lit(0.01)
                                 < F.col("expected_principal_due") + F.col("expected_interest_due"), True))
                  .alias("short_instalments")))
    # Each instalment's first repayment day on or after its due date: a
    # loan's instalments and repayment days are sorted by date together, an
    # instalment ahead of a repayment on its due date, and the earliest
    # repayment day at or after each instalment is read off in one pass.
    nodate = F.lit(None).cast("date")
    marks = sched.select("loan_id", F.col("due_date").alias("_d"), F.lit(0).alias("_kind"), "due_date",
                         "grace_days", nodate.alias("txn_date"))
    days = daily.select("loan_id", F.col("txn_date").alias("_d"), F.lit(1).alias("_kind"), nodate.alias("due_date"),
                        F.lit(None).cast(sched.schema["grace_days"].dataType).alias("grace_days"), "txn_date")
    ahead = Window.partitionBy("loan_id").orderBy("_d", "_kind").rowsBetween(0, Window.unboundedFollowing)
    late = (marks.unionByName(days).withColumn("first_pay", F.min("txn_date").over(ahead))
            .filter(F.col("_kind") == 0)
            .groupBy("loan_id").agg(F.count(F.when(
                F.col("first_pay").isNull() | (F.col("first_pay") > F.date_add("due_date", F.col("grace_days"))),
                True)).alias("late_instalments")))
    flows = ledger.groupBy("loan_id").agg(
        F.sum(F.when(F.col("txn_type") == "REPAYMENT", F.col("amount"))).alias("repaid"),
        F.sum(F.when(F.col("txn_type") == "REPAYMENT", F.col("n")).otherwise(0)).alias("n_repayments"),
        F.sum(F.when(F.col("txn_type") == "PENALTY", F.col("n")).otherwise(0)).alias("n_penalties"),
        F.sum(F.when(F.col("txn_type") == "DISBURSEMENT", F.col("amount"))).alias("disbursed"),
        F.sum(F.when(F.col("txn_type") == "PASS_THROUGH", F.col("amount"))).alias("passed"),
        F.max(F.when(F.col("txn_type") == "REPAYMENT", F.col("txn_date"))).alias("last_repayment"))
    rows = base.join(on_due, "loan_id", "left").join(flows, "loan_id", "left").join(late, "loan_id", "left")
    status = canon("status")
    return rows.select(
        "loan_id",
        F.log1p(F.col("principal_amount").cast("double")).alias("log_principal"),
        F.col("interest_rate_annual").cast("double").alias("rate"),
        F.col("term_months").cast("double").alias("term"),
        _ratio(F.coalesce(F.col("repaid"), F.lit(0)), F.col("due_to_cut")).alias("paid_ratio"),
        F.coalesce(F.col("n_repayments"), F.lit(0)).cast("double").alias("n_repayments"),
        F.coalesce(F.col("n_penalties"), F.lit(0)).cast("double").alias("n_penalties"),
        F.coalesce(F.col("short_instalments"), F.lit(0)).cast("double").alias("short_instalments"),
        F.coalesce(F.datediff("cut_date", "last_repayment"), F.lit(400)).cast("double")
        .alias("days_since_last_repayment"),
        _ratio(F.coalesce(F.col("passed"), F.lit(0)), F.coalesce(F.col("disbursed"), F.lit(0))).alias("pass_ratio"),
        F.coalesce(F.col("late_instalments"), F.lit(0)).cast("double").alias("late_instalments"),
        F.when(status == "DEFAULT", 1.0).when(status == "CLOSED", 0.0).alias("label"))


def default_risk_scores(loans: DataFrame, schedule: DataFrame, txns: DataFrame,
                        holdout_mod: int = 5) -> DataFrame:
    """Risk of default per loan from early behaviour, by logistic regression.

    Trained on labelled loans whose ``loan_id`` is not a multiple of
    ``holdout_mod``; the multiples are held out for evaluation.  Returns
    ``loan_id, score`` with the predicted probability of default.
    """
    feats = default_risk_features(loans, schedule, txns).checkpoint()  # read to fit and again to score
    train = feats.filter(F.col("label").isNotNull() & (F.col("loan_id") % holdout_mod != 0))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select("loan_id", vector_to_array("probability")[1].alias("score"))


DELAY_FEATURES = ["grace", "rate", "log_principal", "term", "instalment_no", "history_mean", "history_max",
                  "unsettled", "last_days_late"]


def delay_features(loans: DataFrame, schedule: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Per instalment: its terms and the loan's settlement history known before it.

    History counts only instalments due and settled before the row's own due
    date, and settled on or before ``as_of``, so training rows see no more
    than a forecast would.  ``unsettled`` counts the earlier instalments that
    were due by then and still open.  Adds ``days_late`` (the target) and ``upcoming``
    (due after ``as_of``).

    Each instalment gives two marks on its loan's time line: one at its due
    date, and one from which on its outcome is known.  A sorted pass per loan
    then reads the history off at every due date.
    """
    tasks = tasks_for(schedule)
    s = instalment_settlement(loans, schedule, txns).repartition(tasks, "schedule_id")
    known = F.when(F.col("settled_date") <= date_lit(as_of), F.col("days_late").cast("double"))
    w = Window.partitionBy("loan_id").orderBy("due_date", "schedule_id")
    before = Window.partitionBy("loan_id").orderBy("_day", "_told", "schedule_id").rowsBetween(Window.unboundedPreceding, -1)
    due = F.struct(F.col("due_date").alias("_day"), F.lit(False).alias("_told"), F.lit(None).cast("double").alias("_past"))
    told = F.struct(F.greatest("due_date", "settled_date").alias("_day"), F.lit(True).alias("_told"), F.col("_known").alias("_past"))
    rows = (s.join(schedule.select("schedule_id", "grace_days").repartition(tasks, "schedule_id"), "schedule_id")
            .repartition(tasks, "loan_id")
            .join(loans.select("loan_id", "principal_amount", "interest_rate_annual", "term_months")
                  .repartition(tasks, "loan_id"), "loan_id")
            .withColumn("_known", known)
            .withColumn("instalment_no", F.row_number().over(w).cast("double"))
            .select("*", F.inline(F.when(F.col("_known").isNull(), F.array(due)).otherwise(F.array(due, told))))
            .withColumn("history_mean", F.coalesce(F.avg("_past").over(before), F.lit(0.0)))
            .withColumn("history_max", F.coalesce(F.max("_past").over(before), F.lit(0.0)))
            .withColumn("history_n", F.count("_past").over(before).cast("double"))
            .withColumn("last_days_late", F.coalesce(F.last("_past", ignorenulls=True).over(before), F.lit(0.0)))
            .withColumn("unsettled", F.count(F.when(~F.col("_told") & (F.col("due_date") <= date_lit(as_of)), True)).over(before)
                        - F.col("history_n"))
            .where(~F.col("_told")))
    return rows.select(
        "schedule_id", "loan_id", "due_date",
        F.col("grace_days").cast("double").alias("grace"),
        F.col("interest_rate_annual").cast("double").alias("rate"),
        F.log1p(F.col("principal_amount").cast("double")).alias("log_principal"),
        F.col("term_months").cast("double").alias("term"),
        "instalment_no", "history_mean", "history_max", "history_n", "unsettled", "last_days_late",
        F.col("_known").alias("days_late"),
        (F.col("due_date") > date_lit(as_of)).alias("upcoming"))


def repayment_delay_forecast(loans: DataFrame, schedule: DataFrame, txns: DataFrame, as_of: dt.date,
                             settling_days: int = 60) -> DataFrame:
    """Days after its due date each upcoming instalment is expected to be paid.

    Gradient-boosted trees learn days late from instalments settled by
    ``as_of``; every instalment due after ``as_of`` is then forecast.  Of the
    instalments due in the last ``settling_days`` only the early payers are
    settled yet, so these don't train the model.
    Returns ``schedule_id, loan_id, due_date, predicted_days_late``.
    """
    feats = delay_features(loans, schedule, txns, as_of).checkpoint()  # read to fit and again to forecast
    settled = F.col("days_late").isNotNull() & (F.col("due_date") <= date_lit(as_of - dt.timedelta(days=settling_days)))
    train = feats.filter(settled)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=DELAY_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="days_late", maxIter=30, maxDepth=4, seed=7),
    ])
    model = pipeline.fit(train)
    return (model.transform(feats.filter(F.col("upcoming")))
            .select("schedule_id", "loan_id", "due_date", F.col("prediction").alias("predicted_days_late")))


def transaction_anomaly_scores(loans: DataFrame, schedule: DataFrame, txns: DataFrame,
                               target_tasks: int | None = None) -> DataFrame:
    """How unusual each ledger row is against its loan's terms and its rows of the same type.

    ``amount_z`` and ``lag_z`` are absolute z-scores of the amount and of the
    recording delay (days from transaction date to recording) among the
    loan's rows of that type; ``party_mismatch`` is 1 when payer or payee is
    not the loan's party for the type; ``pair_share`` is the share of those
    rows with the same payer and payee.  ``amount_off`` compares the amount
    with what the loan's terms ask for: the principal for disbursements and
    pass-throughs, the largest instalment for repayments.  It is the
    natural logarithm of their ratio, and 0 for smaller amounts, since money
    often moves in parts, or where there is nothing to compare.
    ``score`` grows from 0 towards 1 with all five.  Statistics are aggregated
    per (loan, type) and joined back to the rows with a balanced join.
    """
    rows = distinct_ledger(txns).withColumn("lag", F.datediff(utc_date("created_at"), F.col("txn_date")).cast("double"))
    key = ["loan_id", "txn_type"]
    stats = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("amount").cast("double")).alias("amount_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("amount_sd"),
        F.avg("lag").alias("lag_mean"), F.stddev_pop("lag").alias("lag_sd"))
    pairs = rows.groupBy(*key, "from_company_id", "to_company_id").agg(F.count(F.lit(1)).alias("pair_n"))
    instalments = schedule.groupBy("loan_id").agg(
        F.max(F.col("expected_principal_due") + F.col("expected_interest_due")).alias("instalment"))
    terms = loans.select("loan_id", "lender_company_id", "borrower_company_id", "intermediary_company_id",
                         "principal_amount").join(instalments, "loan_id", "left")
    pair_key = key + ["from_company_id", "to_company_id"]
    # Copies of a row hardly change which keys are hot, so these are counted on the ledger as stored.
    stored = txns.select("loan_id", canon("txn_type").alias("txn_type"), "from_company_id", "to_company_id")
    joined = balanced_join(rows.select("txn_id", "loan_id", "txn_type", "from_company_id", "to_company_id",
                                       "amount", "lag"),
                           stats.join(terms, "loan_id", "left"), key, how="left",
                           spread=F.xxhash64("txn_id"), hot=hot_keys(stored, key, target_tasks))
    joined = balanced_join(joined, pairs, pair_key, how="left", spread=F.xxhash64("txn_id"),
                           hot=hot_keys(stored, pair_key, target_tasks))
    exp_from = F.coalesce(*[F.when(F.col("txn_type") == t, F.col(a)) for t, (a, _) in DIRECTIONS.items()])
    exp_to = F.coalesce(*[F.when(F.col("txn_type") == t, F.col(b)) for t, (_, b) in DIRECTIONS.items()])

    def z(value, mean, sd):
        return F.when(F.col(sd) > 0, F.abs(F.col(value).cast("double") - F.col(mean)) / F.col(sd)).otherwise(F.lit(0.0))

    mismatch = F.when(exp_from.isNotNull() & (~F.col("from_company_id").eqNullSafe(exp_from)
                                              | ~F.col("to_company_id").eqNullSafe(exp_to)), 1).otherwise(0)
    asked = F.when(F.col("txn_type").isin("DISBURSEMENT", "PASS_THROUGH"), F.col("principal_amount")).when(
        F.col("txn_type") == "REPAYMENT", F.col("instalment")).cast("double")
    off = F.when((asked > 0) & (F.col("amount") > 0), F.greatest(F.log(F.col("amount").cast("double") / asked), F.lit(0.0))).otherwise(0.0)
    out = joined.select("txn_id", "loan_id", "txn_type", off.alias("amount_off"),
                        z("amount", "amount_mean", "amount_sd").alias("amount_z"),
                        z("lag", "lag_mean", "lag_sd").alias("lag_z"),
                        mismatch.alias("party_mismatch"),
                        (F.col("pair_n") / F.col("n")).alias("pair_share"))
    weight = 4 * F.col("amount_off") + F.col("amount_z") + F.col("lag_z") + 3 * F.col("party_mismatch") + 2 * (1 - F.col("pair_share"))
    return out.withColumn("score", 1 - 1 / (1 + weight / 3))
