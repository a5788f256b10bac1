"""Idempotent micro-batch sinks on shared storage.

``foreachBatch`` may run a micro-batch again after a restart.  Each sink here
names its output after the batch id and skips a batch that has already
committed, so a replay neither loses nor repeats rows; an attempt that stopped
before committing is ignored and written afresh beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.plans import storage

EPOCH = "_epoch"
BATCH_DIR = "batch="  # batch folders are partitions of the changelog


def batch_name(epoch_id: int) -> str:
    return f"epoch-{int(epoch_id):09d}"


def committed(spark: SparkSession, root: str, name: str) -> bool:
    return any(storage.is_complete(spark, f"{root}/{n}") for n in storage.child_folders(spark, root)
               if n.startswith(f"{BATCH_DIR}{name}-a"))


def write_batch(df: DataFrame, epoch_id: int, root: str, partition_by: list[str] | None = None) -> None:
    """Append one micro-batch's rows, tagged with the batch id, exactly once."""
    spark = df.sparkSession
    name = batch_name(epoch_id)
    if committed(spark, root, name):
        return
    attempts = [n for n in storage.child_folders(spark, root) if n.startswith(f"{BATCH_DIR}{name}-a")]
    writer = df.withColumn(EPOCH, F.lit(int(epoch_id)).cast("bigint")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{BATCH_DIR}{name}-a{len(attempts) + 1:03d}")


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed micro-batches' rows, or None when there are none."""
    paths = [f"{root}/{n}" for n in storage.child_folders(spark, root) if storage.holds_rows(spark, f"{root}/{n}")]
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop("batch")


def run_until_drained(stream: DataFrame, handler, checkpoint: str, output_mode: str = "update") -> None:
    """Run ``stream`` into ``handler`` (a ``foreachBatch`` function) over all data available now.

    Progress is checkpointed under ``checkpoint``, so a stopped run resumes
    from the last committed batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
