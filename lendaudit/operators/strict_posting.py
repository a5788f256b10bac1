"""Posting batches whole or not at all.

A batch is refused if any of its postings is bad.  Batches are taken in the
order of their lowest ``seq``, and only a posted batch uses up its references,
so whether a batch can be posted may depend on what became of earlier ones.

Most batches share no reference with another and are settled at once.  The
others are settled in rounds: a batch that is the earliest open one for all its
references is posted, and the open batches that share one of them are refused.
Each round works on the shared references of the open batches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendaudit.operators.postings import REASON_DUPLICATE, REFERENCE_KEY, check_each, first_claim


def settle(claims: DataFrame) -> DataFrame:
    """Which batches are refused because an earlier posted batch holds one of their references.

    ``claims`` has the columns of ``REFERENCE_KEY`` and ``turn``, the batch's
    place in the order, for batches with nothing else against them.  Returns
    ``turn`` of the refused ones.  The number of rounds is the length of the
    longest chain of batches of which each waits for the one before.
    """
    shared = claims.groupBy(*REFERENCE_KEY).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    claims = claims.join(shared, REFERENCE_KEY, "left_semi").checkpoint()
    refused = claims.select("turn").limit(0).checkpoint()
    while not claims.isEmpty():
        first = claims.groupBy(*REFERENCE_KEY).agg(F.min("turn").alias("_first"))
        posted = (claims.join(first, REFERENCE_KEY).groupBy("turn")
                  .agg(F.min(F.col("turn") == F.col("_first")).alias("_ready")).filter("_ready").select("turn").checkpoint())
        used = claims.join(posted, "turn", "left_semi").select(*REFERENCE_KEY).distinct()
        late = (claims.join(used, REFERENCE_KEY, "left_semi").join(posted, "turn", "left_anti")
                .select("turn").distinct().checkpoint())
        claims = claims.join(posted.unionByName(late), "turn", "left_anti").checkpoint()
        refused = refused.unionByName(late).checkpoint()
    return refused


def judge_batches(feed: DataFrame, loans: DataFrame, companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """The feed, one row per ``seq``, with each posting's ``reason`` and whether its batch is ``posted``.

    Reasons are those of ``check_postings``, except that a reference counts as
    repeated only if the stored ledger, a batch posted earlier, or a lower
    ``seq`` of the same batch holds it.  Postings without a ``batch_id`` form one batch.
    """
    with_ref, without_ref = check_each(feed, loans, companies, ledger)
    with_ref = with_ref.withColumn(
        "reason", F.when(first_claim("batch_id") > 1, F.lit(REASON_DUPLICATE)).otherwise(F.col("reason")))
    # One text per batch that is never null, so that it can be joined on.
    name = F.coalesce(F.concat(F.lit("="), "batch_id"), F.lit(""))
    checked = with_ref.unionByName(without_ref).withColumn("_batch", name).checkpoint()
    batches = checked.groupBy("_batch").agg(F.min("seq").alias("turn"), F.max(F.col("reason").isNotNull()).alias("_bad"))
    claims = (checked.filter(F.col("reason").isNull() & F.col("_ref").isNotNull()).select("_batch", *REFERENCE_KEY)
              .join(batches, "_batch").checkpoint())
    able = claims.filter("not _bad").select(*REFERENCE_KEY, "turn")
    refused = settle(able)
    posted = batches.filter("not _bad").join(refused, "turn", "left_anti").select("_batch", F.lit(True).alias("posted"))
    # A reference is used up by one posted batch at most; later batches that carry it repeat it.
    taken = able.join(refused, "turn", "left_anti").select(*REFERENCE_KEY, F.col("turn").alias("_taken"))
    repeats = (claims.join(taken, REFERENCE_KEY).filter("turn > _taken").select("_batch", *REFERENCE_KEY)
               .withColumn("_repeats", F.lit(True)))
    judged = checked.join(repeats, ["_batch", *REFERENCE_KEY], "left").join(posted, "_batch", "left")
    reason = F.coalesce("reason", F.when(F.col("_repeats"), F.lit(REASON_DUPLICATE)))
    return judged.withColumns({"reason": reason, "posted": F.coalesce("posted", F.lit(False))}).drop("_batch", "_ref", "_repeats").checkpoint()


def batch_outcomes(judged: DataFrame) -> DataFrame:
    """One row per batch: ``batch_id, outcome, posted_rows, first_bad_seq, reason``."""
    bad = F.when(F.col("reason").isNotNull(), F.col("seq"))
    return judged.groupBy("batch_id").agg(
        F.when(F.min("posted"), "POSTED").otherwise("REFUSED").alias("outcome"),
        F.count(F.when(F.col("posted"), True)).alias("posted_rows"),
        F.min(bad).alias("first_bad_seq"), F.min_by("reason", bad).alias("reason"))
