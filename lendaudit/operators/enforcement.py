"""Loading raw tables as their declared schema would: rows that break a constraint are refused.

Tables are taken parents first, and references are checked against the
accepted rows only.  So a refused company takes its loans along, and a refused
loan its schedule, ledger rows, accruals and findings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import canon
from lendaudit.operators.quality import key_entries, missing_references, row_problems
from lendaudit.operators.skew import stored_keys
from lendaudit.sources.schemas import ENUM_COLUMNS, FOREIGN_KEYS, STORED_TABLES, TABLES, UNIQUE_KEYS, first_column


def _with_missing(rows: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """Add ``_missing``: whether one of the row's references matches no accepted row."""
    keys = [(column, parent) for child, column, parent, _ in FOREIGN_KEYS if child == table]
    if not keys:
        return rows.withColumn("_missing", F.lit(False))
    missing = stored_keys(missing_references(rows, table, accepted))
    absent: Column = F.lit(False)
    for i, (column, parent) in enumerate(keys):
        ids = missing.filter(F.col("parent") == parent).select(F.col("missing_id").alias(column), F.lit(True).alias(f"_m{i}"))
        rows = rows.join(ids, column, "left")
        absent = absent | F.col(f"_m{i}").isNotNull()
    return rows.withColumn("_missing", absent).drop(*[f"_m{i}" for i in range(len(keys))])


def _by_keys(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows that share no key value with another row, and all others, copies of a row among them.

    Only hashes of the key values are shuffled.  Two values with one hash do
    no harm: their rows are compared in full with the others.
    """
    def value(columns: list[str]) -> Column:
        entry = F.get(key_entries(rows, [columns]), F.lit(0))
        return F.when(entry.isNotNull(), F.xxhash64(entry["key_name"], entry["key_value"]))

    names = [f"_k{i}" for i in range(len(UNIQUE_KEYS[table]))]
    values = rows.select("*", *[value(columns).alias(name) for name, columns in zip(names, UNIQUE_KEYS[table])])
    held = values.select(F.explode(F.array(*names)).alias("_k")).filter("_k is not null")
    shared = stored_keys(held.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_k"))
    other = F.col(first_column(table)).isNull()
    for name in names:
        values = values.join(shared.select(F.col("_k").alias(name), F.lit(True).alias(f"{name}_shared")), name, "left")
        other = other | F.col(f"{name}_shared").isNotNull()
    return values.filter(~other).select(*rows.columns), values.filter(other).select(*rows.columns)


def _with_repeated(rows: DataFrame, table: str) -> DataFrame:
    """Add ``_repeated``: whether an earlier row without a fault holds the same value of a key.

    Rows are ordered by their first column; different rows with one first
    column (a repeated primary key) are ordered by their other values.
    """
    place = F.struct(F.col(first_column(table)).alias("id"), F.xxhash64(*[f.name for f in TABLES[table].fields]).alias("row"))
    values = (rows.filter("reason is null").withColumn("_place", place)
              .select("_place", F.explode(key_entries(rows, UNIQUE_KEYS[table])).alias("_k")).select("_place", "_k.*"))
    first = (values.groupBy("key_name", "key_value").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .filter("_n > 1").drop("_n"))
    later = stored_keys(values.join(first, ["key_name", "key_value"]).filter("_place > _first").select("_place").distinct())
    return rows.withColumn("_place", place).join(later.withColumn("_repeated", F.lit(True)), "_place", "left").drop("_place")


def enforce(tables: dict[str, DataFrame], store: Callable[[str, DataFrame, DataFrame], DataFrame]) -> None:
    """Judge every row of every table once, and hand the accepted and the refused rows to ``store``.

    ``store(table, accepted, refused)`` writes both and returns the accepted rows
    as read back, against which later tables are checked.  Refused rows have a
    ``reason``, the first that holds: DOMAIN (a null, an unknown ENUM value or an
    over-long text), REFERENCE (a reference without an accepted row) or UNIQUE
    (an earlier row, not refused for the first two reasons, holds the same key).
    ENUM text is trimmed and upper-cased in accepted rows; all else stays as read.
    """
    accepted: dict[str, DataFrame] = {}
    for table in STORED_TABLES:
        names = [f.name for f in TABLES[table].fields]
        rows = _with_missing(tables[table].select(*names), table, accepted)
        reason = F.when(F.size(row_problems(table)) > 0, "DOMAIN").when(F.col("_missing"), "REFERENCE")
        alone, others = _by_keys(rows.select(*names, reason.alias("reason")), table)
        others = _with_repeated(others.distinct().checkpoint(), table)
        others = others.withColumn("reason", F.coalesce("reason", F.when(F.col("_repeated"), "UNIQUE"))).drop("_repeated")
        rows = alone.unionByName(others)
        values = [(canon(c) if c in ENUM_COLUMNS.get(table, {}) else F.col(c)).alias(c) for c in names]
        accepted[table] = store(table, rows.filter("reason is null").select(*values), rows.filter("reason is not null"))
