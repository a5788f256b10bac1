"""Posting the incoming feed as a stream, with the batch load's final outcome.

Each micro-batch is posted with ``lendaudit.plans.jobs.post_batch`` under a
name taken from its batch id.  Keys and seqs committed by earlier
micro-batches are part of the posting log that every batch reads, so the
duplicate-reference check and the re-sent-copy check see the whole feed so
far, whatever the batch boundaries.  A replayed batch finds its name
committed and posts nothing; the stream checkpoint makes a restart resume
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendaudit.plans import jobs
from lendaudit.streaming import changelog


def posting_stream(spark: SparkSession, feed_stream: DataFrame, loans: DataFrame, companies: DataFrame,
                   extract_ledger: DataFrame, state_root: str, run_ts: str) -> None:
    """Drain the feed stream into the posting log (ledger appends and quarantine)."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        jobs.post_batch(spark, batch, loans, companies, extract_ledger, state_root, run_ts,
                        changelog.batch_name(epoch_id))

    changelog.run_until_drained(feed_stream, handle, f"{state_root}/checkpoint", output_mode="append")


def stream_outcomes(spark: SparkSession, feed: DataFrame, state_root: str) -> DataFrame:
    """Outcome, reason and ledger id per distinct seq once the stream has drained."""
    return jobs.posting_outcomes(spark, feed, state_root)
