"""Joins that stay balanced when one key holds a large share of the rows.

One facility loan can carry a third of all ledger rows.  A plain shuffle join
on ``loan_id`` would send all of them to one task.  ``balanced_join`` finds
the hot keys at run time from per-key counts (a map-side combined aggregate),
spreads each hot key's rows of the large side over several salts, and copies
only the hot keys' rows of the small side once per salt.  Cold keys keep a
single salt, so nothing is copied for them.

The hot-key table is bounded: a key is hot only when it holds more than
``total / target_tasks`` rows, so at most ``target_tasks`` keys qualify, and
broadcasting it is safe at any data size.  When no key is hot, the join is a
plain equi-join and adaptive execution plans it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"

#: Rows that one task sorts or groups at a time, about.
ROWS_PER_TASK = 250_000


#: Keys that may be sent to every task, so that the rows joined with them need no shuffle.
FEW_KEYS = 1_000_000


def stored_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint a table of keys; joins broadcast it if it has at most ``FEW_KEYS`` rows.

    Spark can't tell the size of such a table before it has shuffled the rows on the other side.
    """
    stored = keys.checkpoint()
    return F.broadcast(stored) if stored.count() <= FEW_KEYS else stored


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks a shuffle of these tables' rows needs, so that one task's memory does not grow with them.

    A shuffle otherwise has the session's fixed number of partitions.  The
    rows of Parquet tables are counted from their footers.
    """
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def _target_tasks(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def hot_keys(df: DataFrame, keys: list[str], target_tasks: int | None = None) -> DataFrame:
    """Keys holding more than ``1 / target_tasks`` of ``df``'s rows, with salt counts.

    The result has the key columns and ``_salts``, the number of parts a hot
    key's rows are split into (about one task's share each).  At most
    ``target_tasks`` keys can qualify, so the list is brought to the driver
    (two small jobs: the total, then the keys) and returned as a local
    DataFrame that both sides of a join can broadcast without recomputing.
    """
    tasks = target_tasks or _target_tasks(df)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # The total is a plain count of ``df`` (no shuffle); only the key counts are shuffled.
    per_task = df.agg(F.greatest(F.count(F.lit(1)) / F.lit(tasks), F.lit(1.0))).scalar()
    hot = (counts.filter(F.col("_rows") > per_task)
           .select(*keys, F.ceil(F.col("_rows") / per_task).cast("int").alias(SALTS)))
    return df.sparkSession.createDataFrame(hot.collect(), hot.schema)


def hot_values_by_column(df: DataFrame, columns: list[str],
                         target_tasks: int | None = None) -> dict[str, DataFrame]:
    """``hot_keys`` for several single key columns of one table, in one pass.

    The columns' values are stacked and counted together, and the threshold
    is one task's share of the table's rows, as in ``hot_keys``.
    """
    tasks = target_tasks or _target_tasks(df)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("bigint").alias("_val")) for c in columns])).alias("_s"))
    counts = stacked.groupBy("_s._col", "_s._val").agg(F.count(F.lit(1)).alias("_rows"))
    per_task = df.agg(F.greatest(F.count(F.lit(1)) / F.lit(tasks), F.lit(1.0))).scalar()
    rows = (counts.filter(F.col("_rows") > per_task)
            .select("_col", "_val", F.ceil(F.col("_rows") / per_task).cast("int").alias(SALTS)).collect())
    spark = df.sparkSession
    out = {}
    for c in columns:
        schema = f"{c} bigint, {SALTS} int"
        out[c] = spark.createDataFrame([(r["_val"], r[SALTS]) for r in rows if r["_col"] == c], schema)
    return out


def salt_large_side(df: DataFrame, keys: list[str], hot: DataFrame, spread: Column) -> DataFrame:
    """Give each row of the large side a salt in ``[0, _salts)`` for its key."""
    return (df.join(F.broadcast(hot), keys, "left")
            .withColumn(SALT, F.when(F.col(SALTS).isNull(), F.lit(0))
                        .otherwise(F.pmod(spread, F.col(SALTS))).cast("int"))
            .drop(SALTS))


def replicate_small_side(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Copy the small side's rows of hot keys once per salt; others keep salt 0."""
    return (df.join(F.broadcast(hot), keys, "left")
            .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)))
            .drop(SALTS))


def plain_join(large: DataFrame, small: DataFrame, keys: list[str], how: str, condition) -> DataFrame:
    """``balanced_join`` without spreading any key."""
    left, right = large.alias("_l"), small.alias("_r")

    def lcol(name: str) -> Column:
        return F.col(f"_l.{name}")

    def rcol(name: str) -> Column:
        return F.col(f"_r.{name}")

    on = None
    for k in keys:
        term = lcol(k) == rcol(k)
        on = term if on is None else on & term
    if condition is not None:
        on = on & condition(lcol, rcol)
    joined = left.join(right, on, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*[lcol(c) for c in large.columns])
    return joined.select(*[lcol(c) for c in large.columns], *[rcol(c) for c in small.columns if c not in keys])


def balanced_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                  condition=None, spread: Column | None = None,
                  target_tasks: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Join ``large`` to ``small`` on ``keys``, plus an optional residual condition.

    ``how`` may be inner, left, left_semi or left_anti: joins whose result for
    a large-side row depends only on the small side's rows of the same key, so
    splitting a key's large-side rows over salts does not change the result.
    ``condition`` is a function ``(left, right) -> Column`` where ``left(name)``
    and ``right(name)`` give the two sides' columns.  ``spread`` is a column
    that varies within a key, such as a row id; it defaults to a hash of all
    large-side columns.  ``hot`` may pass keys from an earlier ``hot_keys``
    call, for instance counted on the raw rows before a de-duplication, or
    when the same large side is joined repeatedly.  The result has the
    large side's columns, then the small side's non-key columns.
    """
    if spread is None:
        spread = F.xxhash64(*[F.col(c) for c in large.columns])
    if hot is None:
        hot = hot_keys(large, keys, target_tasks)
    if hot.isEmpty():
        return plain_join(large, small, keys, how, condition)
    left = salt_large_side(large, keys, hot, spread).alias("_l")
    right = replicate_small_side(small, keys, hot).alias("_r")

    def lcol(name: str) -> Column:
        return F.col(f"_l.{name}")

    def rcol(name: str) -> Column:
        return F.col(f"_r.{name}")

    on = None
    for k in keys + [SALT]:
        term = lcol(k) == rcol(k)
        on = term if on is None else on & term
    if condition is not None:
        on = on & condition(lcol, rcol)
    joined = left.join(right, on, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*[lcol(c) for c in large.columns])
    right_cols = [c for c in small.columns if c not in keys]
    return joined.select(*[lcol(c) for c in large.columns], *[rcol(c) for c in right_cols])
