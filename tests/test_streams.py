"""Streams give the batch results whatever the micro-batch boundaries, and restarts repeat nothing."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lendaudit.operators import reports
from lendaudit.plans import jobs, runs
from lendaudit.plans.oracles import ORACLE_SQL
from lendaudit.sources import read_table
from lendaudit.sources.schemas import LOAN_TRANSACTIONS, POSTINGS
from lendaudit.streaming import ledger_streams, posting_stream
from tests.helpers import duckdb_rows, rows_of

RUN_TS = "2026-07-15 00:00:00"


def split_into_files(df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files in ``order`` (file names sort in that order)."""
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for k in range(1, parts + 1):
        bounded.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def file_stream(spark, folder: str, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_posting_stream_equals_batch_load(spark, small_folder, scratch_dir):
    feed, loans, comp, txns = (read_table(spark, small_folder, n)
                               for n in ["postings", "loans", "companies", "loan_transactions"])
    # The feed arrives in seq order over four files; re-sent copies of early
    # postings arrive again in a fifth, later micro-batch.
    landing = f"{scratch_dir}/landing"
    split_into_files(feed, landing, 4, "seq")
    feed.orderBy("seq").limit(30).coalesce(1).write.parquet(f"{landing}/part-999")
    batch = jobs.posting_batch_load(spark, feed, loans, comp, txns, f"{scratch_dir}/batch", RUN_TS)
    state = f"{scratch_dir}/stream"
    posting_stream.posting_stream(spark, file_stream(spark, landing, POSTINGS), loans, comp, txns, state, RUN_TS)
    streamed = posting_stream.stream_outcomes(spark, feed, state)
    assert rows_of(streamed) == rows_of(batch)
    # A restart over the same feed and checkpoint posts nothing again.
    posting_stream.posting_stream(spark, file_stream(spark, landing, POSTINGS), loans, comp, txns, state, RUN_TS)
    ledger = jobs.ledger_table(spark, txns, state)
    accepted = streamed.filter(F.col("outcome") == "ACCEPTED").count()
    assert ledger.count() == txns.count() + accepted
    assert ledger.select("txn_id").distinct().count() == txns.select("txn_id").distinct().count() + accepted


def test_posting_batch_rerun_never_posts_twice(spark, small_folder, scratch_dir):
    feed, loans, comp, txns = (read_table(spark, small_folder, n)
                               for n in ["postings", "loans", "companies", "loan_transactions"])
    first = rows_of(jobs.posting_batch_load(spark, feed, loans, comp, txns, scratch_dir, RUN_TS))
    again = rows_of(jobs.posting_batch_load(spark, feed, loans, comp, txns, scratch_dir, RUN_TS))
    assert first == again
    distinct_seqs = feed.select("seq").distinct().count()
    assert len(first) == distinct_seqs
    ids = [r[3] for r in first if r[1] == "ACCEPTED"]
    seqs = [r[0] for r in first if r[1] == "ACCEPTED"]
    assert sorted(ids) == [i for _, i in sorted(zip(seqs, ids))]
    assert min(ids) > txns.agg(F.max("txn_id")).first()[0]


def test_streams_equal_batch_results_on_unsorted_files(spark, small_folder, scratch_dir):
    txns = read_table(spark, small_folder, "loan_transactions")
    # Files in no order of time, with copies of many rows again in later ones.
    mixed = txns.withColumn("mix", F.xxhash64("txn_id"))
    landing = f"{scratch_dir}/in/loan_transactions.parquet"
    mixed.repartition(3, "mix").drop("mix").write.parquet(landing)
    mixed.where("pmod(mix, 5) = 0").drop("mix").coalesce(2).write.mode("append").parquet(landing)
    stream = (spark.readStream.schema(LOAN_TRANSACTIONS).option("maxFilesPerTrigger", 1).parquet(landing))
    got = ledger_streams.run_figure(stream, ledger_streams.CASHFLOW_TOTALS, f"{scratch_dir}/state")
    loans_seen = txns.select("loan_id").distinct()
    batch = reports.cashflow_summary(loans_seen.withColumn("external_ref", F.lit(None).cast("string")), txns)
    assert rows_of(got) == rows_of(batch.drop("external_ref"))
    for name in ["stream_cashflow_totals", "stream_duplicate_repayment_alerts", "stream_intermediary_daily_inflow"]:
        assert rows_of(getattr(runs, name)(spark, f"{scratch_dir}/in")) == duckdb_rows(small_folder, ORACLE_SQL[name])


def test_streams_without_rows_give_typed_results(spark, scratch_dir):
    path = f"{scratch_dir}/in/loan_transactions.parquet"
    spark.createDataFrame([], LOAN_TRANSACTIONS).write.parquet(path)
    assert runs.stream_cashflow_totals(spark, f"{scratch_dir}/in").count() == 0
    assert runs.stream_intermediary_daily_inflow(spark, f"{scratch_dir}/in").columns == ["to_company_id", "txn_date", "row_count", "amount"]


def test_late_penalty_watch_clears_pairs_with_later_penalties(spark, small_folder, scratch_dir):
    txns = read_table(spark, small_folder, "loan_transactions")
    sched = read_table(spark, small_folder, "loan_schedule")
    landing = f"{scratch_dir}/ledger"
    split_into_files(txns, landing, 3, "created_at")
    got = ledger_streams.late_penalty_watch(spark, file_stream(spark, landing, LOAN_TRANSACTIONS), sched,
                                            f"{scratch_dir}/state")
    from lendaudit.operators.rules import late_repayment_pairs
    want = (late_repayment_pairs(sched, txns).filter(~F.col("covered"))
            .select("loan_id", "repayment_date", "due_date", "grace_days"))
    assert rows_of(got) == rows_of(want) and len(rows_of(want)) > 0
