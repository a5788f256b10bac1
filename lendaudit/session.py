"""Spark session settings the jobs are designed for.

Sizing on a cluster: set ``spark.sql.shuffle.partitions`` to about the
largest shuffle's bytes over 128 MB (for a ledger of 100 TB, tens of
thousands); adaptive execution then merges the partitions of the smaller
shuffles.  The same number is the target task count of the hot-key splits,
so a key is split once it holds more than one task's share of the rows.
``spark.checkpoint.dir`` must name storage every node can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for correctness or for the shape of the plans.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "lendaudit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs keep their snapshots and stream checkpoints below it, so that they
    survive the loss of any executor.  The setting must be present; it names
    storage every node can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
    return root
