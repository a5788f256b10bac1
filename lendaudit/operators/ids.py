"""Surrogate ids for new rows without a single-task global numbering.

A global ``row_number`` runs in one task, and ``monotonically_increasing_id``
depends on the partitioning, so neither suits a large table on its own.
``assign_ids`` range-partitions the rows on their whole sort key (group first,
then every order column), so the ranges are balanced by Spark's sampled bounds
even when one leading value, such as a single loan, holds a large share of
the rows.  Each range is sorted in its own task and its rows are numbered by
position, and the numbered rows are stored; the ranges are counted (one small row per range), the counts turned
into offsets and added.  The result equals
``start + row_number() OVER (ORDER BY group, order_by...)``: dense, in order,
and deterministic up to the order of identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _default_buckets(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def assign_ids(df: DataFrame, id_col: str, start: int | Column, order_by: list[str],
               group_by: Column | None = None, buckets: int | None = None,
               materialize: bool = True) -> DataFrame:
    """Add ``id_col`` numbering the rows from ``start + 1`` in ``(group_by, order_by)`` order.

    Rows of a smaller ``group_by`` value get smaller ids than every row of a
    larger one (for example, one rule's findings before the next rule's).
    The rows are read twice (range sampling, then the shuffle), so by default
    they are first written to the checkpoint storage; pass
    ``materialize=False`` when ``df`` is already stored.  The ranges' bounds
    come from a sample that differs from run to run, so the ranged rows are
    stored as well: the counts and the ids are then taken from the same ranges.
    """
    nb = buckets or _default_buckets(df)
    if materialize:
        df = df.checkpoint()
    sort_key = [F.col("_grp").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order_by]
    keyed = df.withColumn("_grp", group_by if group_by is not None else F.lit(0))
    # The partition count is given explicitly, so adaptive execution keeps
    # the ranges as they are and a partition's id is its range's rank.
    ranged = (keyed.repartitionByRange(nb, *sort_key).sortWithinPartitions(*sort_key)
              .withColumn("_bkt", F.spark_partition_id().cast("bigint")))
    # Within a sorted partition the documented lower 33 bits of
    # monotonically_increasing_id are the row's position.
    numbered = ranged.withColumn("_rn", F.monotonically_increasing_id() - F.shiftleft(F.col("_bkt"), 33) + 1).checkpoint()
    counts = numbered.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: small and bounded, so one ordered window and a broadcast suit it.
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_bkt")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(F.broadcast(offsets.select("_bkt", "_off")), "_bkt")
    return (out.withColumn(id_col, (start_col + F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_grp", "_bkt", "_rn", "_off"))
