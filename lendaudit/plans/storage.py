"""Tables kept as numbered, complete snapshots on shared storage.

Parquet folders cannot be updated in place, so a job that changes a table
writes a complete new snapshot folder ``v000001``, ``v000002`` ... next to the
old ones.  Spark marks a folder complete with ``_SUCCESS`` only when its write
job commits, and readers take the newest complete folder.  A stopped or failed
write therefore leaves the previous snapshot current and readable, and a
restart simply writes again.  Nothing here deletes a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def holds_rows(spark: SparkSession, path: str) -> bool:
    """Whether a complete write left any data files; a partitioned write of no rows leaves none."""
    fs, p = _fs(spark, path)
    return is_complete(spark, path) and any(st.getPath().getName()[0] not in "_." for st in fs.listStatus(p))


def child_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` (none when it does not exist)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def _numbered(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in child_folders(spark, root):
        if name.startswith(SNAPSHOT_PREFIX) and name[len(SNAPSHOT_PREFIX):].isdigit():
            out.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(out)


def snapshot_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{number:06d}"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot folder under ``root``, or None."""
    for n in reversed(_numbered(spark, root)):
        path = snapshot_path(root, n)
        if is_complete(spark, path):
            return path
    return None


def read_current(spark: SparkSession, root: str, fallback: DataFrame | None = None) -> DataFrame | None:
    """The current snapshot of a table, or ``fallback`` when it has none yet."""
    path = current_snapshot(spark, root)
    if path is None:
        return fallback
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot under ``root`` and return its folder.

    The number is one above every folder present, complete or not, so a new
    write never reuses the folder of a stopped one.
    """
    spark = df.sparkSession
    numbers = _numbered(spark, root)
    path = snapshot_path(root, (numbers[-1] if numbers else 0) + 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def next_run_folder(spark: SparkSession, root: str, prefix: str = "run-") -> str:
    """A new, unused folder name ``root/run-000001`` ... for one run's output."""
    used = [int(n[len(prefix):]) for n in child_folders(spark, root)
            if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return f"{root.rstrip('/')}/{prefix}{(max(used) if used else 0) + 1:06d}"
