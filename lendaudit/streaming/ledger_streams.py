"""Running figures kept up to date as ledger rows arrive.

Ledger rows may arrive in any order and at any delay, and a row may be sent
again in a later micro-batch.  A batch's new rows are those whose ``txn_id`` no
earlier batch has committed; a re-sent row has its original's ``created_at``,
so only committed rows of the batch's ``created_at`` range are read for this.
Each batch commits the ids and the partial figures of its new rows in one
write, so a replay neither loses nor repeats rows, no row is ever too late, and
no state is held in memory.  The current figures are the sums of the partial ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.functions import canon, wide_money, zero_money
from lendaudit.operators.rules import LATE_PAIRS_SQL, late_pairs, penalty_cover_days
from lendaudit.operators.skew import tasks_for
from lendaudit.sources.schemas import LOAN_TRANSACTIONS
from lendaudit.streaming import changelog


@dataclass(frozen=True)
class RunningFigure:
    """Sums per key over distinct ledger rows.

    ``measures`` gives the columns to sum from rows with canonical
    ``txn_type``; ``types`` limits the rows to some types; ``having`` filters
    the current figures.
    """

    keys: list[str]
    measures: Callable[[], dict]
    types: list[str] | None = None
    having: str = "true"

    def partial(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("txn_type", canon("txn_type"))
        if self.types:
            rows = rows.filter(F.col("txn_type").isin(self.types))
        return self._sums(rows.select(*self.keys, *[c.alias(n) for n, c in self.measures().items()]))

    def _sums(self, rows: DataFrame) -> DataFrame:
        types = dict(rows.dtypes)
        return rows.groupBy(*self.keys).agg(*[
            (F.sum(n) if types[n] in ("int", "bigint") else wide_money(F.sum(n))).alias(n) for n in self.measures()])

    def current(self, partials: DataFrame) -> DataFrame:
        return self._sums(partials).filter(self.having)


def _of(txn_type: str):
    return F.when(F.col("txn_type") == txn_type, F.col("amount")).otherwise(zero_money())


CASHFLOW_TOTALS = RunningFigure(["loan_id"], lambda: {
    "total_disbursed": _of("DISBURSEMENT"), "total_passed_through": _of("PASS_THROUGH"),
    "total_repaid": _of("REPAYMENT"), "total_penalties": _of("PENALTY")})

DUPLICATE_REPAYMENTS = RunningFigure(
    ["loan_id", "txn_date", "amount"], lambda: {"copies": F.lit(1).cast("bigint")}, ["REPAYMENT"], "copies >= 2")

INTERMEDIARY_DAILY_INFLOW = RunningFigure(
    ["to_company_id", "txn_date"], lambda: {"row_count": F.lit(1).cast("bigint"), "total": F.col("amount")}, ["PASS_THROUGH"])


def new_rows(batch: DataFrame, epoch_id: int, sink: str) -> DataFrame:
    """The rows of ``batch``, once each, whose ``txn_id`` no earlier batch has committed to ``sink``."""
    rows = batch.repartition(tasks_for(batch), "txn_id").dropDuplicates(["txn_id"])
    log = changelog.read_batches(batch.sparkSession, sink)
    if log is None:
        return rows
    low, high = batch.agg(F.min("created_at"), F.max("created_at")).first()
    seen = log.filter((F.col("kind") == "id") & (F.col(changelog.EPOCH) < epoch_id)
                      & F.col("created_at").between(F.lit(low), F.lit(high))).select("txn_id")
    return rows.join(seen, "txn_id", "left_anti")


def run_figure(stream: DataFrame, figure: RunningFigure, state_root: str) -> DataFrame:
    """Drain a stream of ledger rows into the figure's changelog; return the current figures."""
    spark = stream.sparkSession
    sink = f"{state_root}/changelog"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = new_rows(batch, epoch_id, sink)
        ids = rows.select(F.lit("id").alias("kind"), "txn_id", "created_at")
        sums = figure.partial(rows).withColumn("kind", F.lit("sum"))
        changelog.write_batch(ids.unionByName(sums, allowMissingColumns=True), epoch_id, sink, partition_by=["kind"])

    changelog.run_until_drained(stream, handle, f"{state_root}/checkpoint", output_mode="append")
    log = changelog.read_batches(spark, sink)
    if log is None:
        return figure.current(figure.partial(spark.createDataFrame([], LOAN_TRANSACTIONS)))
    return figure.current(log.filter(F.col("kind") == "sum").select(*figure.keys, *figure.measures()))


def late_penalty_watch(spark: SparkSession, stream: DataFrame, schedule: DataFrame, state_root: str,
                       lookback: int = 45, lookahead: int = 3) -> DataFrame:
    """Repayment days past an instalment's grace that no penalty has cleared.

    Every micro-batch adds its new late pairs (repayment days joined to the
    static schedule) and the days its penalties cover to one changelog, in one
    write.  A pair stays open until a penalty from any batch, earlier or
    later, covers its day; the open pairs are the pairs with no cover.
    """
    sink = f"{state_root}/changelog"
    sched = schedule.select("loan_id", "schedule_id", "due_date", "grace_days")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.dropDuplicates(["txn_id"]).withColumn("txn_type", canon("txn_type"))
        days = (rows.filter(F.col("txn_type") == "REPAYMENT")
                .select("loan_id", F.col("txn_date").alias("repayment_date")).distinct())
        pairs = late_pairs(days, sched, lookback).select(
            F.lit("pair").alias("kind"), "loan_id", "repayment_date", "schedule_id", "due_date", "grace_days")
        covers = penalty_cover_days(rows, lookahead).select(
            F.lit("cover").alias("kind"), "loan_id", "repayment_date",
            F.lit(None).cast("bigint").alias("schedule_id"), F.lit(None).cast("date").alias("due_date"),
            F.lit(None).cast("int").alias("grace_days"))
        changelog.write_batch(pairs.unionByName(covers), epoch_id, sink, partition_by=["kind"])

    changelog.run_until_drained(stream, handle, f"{state_root}/checkpoint", output_mode="append")
    rows = changelog.read_batches(spark, sink)
    if rows is None:
        return spark.createDataFrame([], "loan_id bigint, repayment_date date, due_date date, grace_days int")
    pairs = (rows.filter(F.col("kind") == "pair")
             .select("loan_id", "repayment_date", "schedule_id", "due_date", "grace_days").distinct())
    covers = rows.filter(F.col("kind") == "cover").select("loan_id", "repayment_date").distinct()
    return (pairs.join(covers, ["loan_id", "repayment_date"], "left_anti")
            .select("loan_id", "repayment_date", "due_date", "grace_days"))


# ---- reference SQL (DuckDB): the final figures once the ledger has arrived --

STREAM_CASHFLOW_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT txn_id, loan_id, upper(trim(txn_type)) AS t, amount FROM loan_transactions)
SELECT loan_id,
       CAST(coalesce(sum(CASE WHEN t = 'DISBURSEMENT' THEN amount END), 0) AS DECIMAL(24,2)) AS total_disbursed,
       CAST(coalesce(sum(CASE WHEN t = 'PASS_THROUGH' THEN amount END), 0) AS DECIMAL(24,2)) AS total_passed_through,
       CAST(coalesce(sum(CASE WHEN t = 'REPAYMENT' THEN amount END), 0) AS DECIMAL(24,2)) AS total_repaid,
       CAST(coalesce(sum(CASE WHEN t = 'PENALTY' THEN amount END), 0) AS DECIMAL(24,2)) AS total_penalties
FROM l GROUP BY loan_id"""

STREAM_DUPLICATE_REPAYMENT_ALERTS_SQL = """
SELECT loan_id, txn_date, amount, count(DISTINCT txn_id) AS copies FROM loan_transactions
WHERE upper(trim(txn_type)) = 'REPAYMENT' GROUP BY 1, 2, 3 HAVING count(DISTINCT txn_id) >= 2"""

STREAM_INTERMEDIARY_DAILY_INFLOW_SQL = """
WITH l AS (SELECT DISTINCT txn_id, to_company_id, txn_date, amount FROM loan_transactions
           WHERE upper(trim(txn_type)) = 'PASS_THROUGH')
SELECT to_company_id, txn_date, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(24,2)) AS amount
FROM l GROUP BY 1, 2"""

STREAM_LATE_PENALTY_WATCH_SQL = f"""
SELECT loan_id, d AS repayment_date, due_date, grace_days
FROM ({LATE_PAIRS_SQL.format(day_filter="")}) p WHERE NOT covered"""
