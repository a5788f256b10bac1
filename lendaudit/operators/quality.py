"""Constraint reports over raw extracts: domains, unique keys and references.

The raw tables were written without their constraints enforced.  Instead of
rejecting a load, these operators list every violation as rows, so a load can
keep all data and report what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendaudit.functions import canon, date_text
from lendaudit.operators.skew import stored_keys
from lendaudit.sources.schemas import (
    ENUM_COLUMNS, FOREIGN_KEYS, LENGTH_LIMITS, NULLABLE, STORED_TABLES, TABLES, UNIQUE_KEYS,
    first_column,
)


def row_problems(table: str) -> Column:
    """A row's failed checks as an array of structs: the column ``c`` and the problem ``p``."""
    checks: list[Column] = []
    schema = TABLES[table]
    for field in schema.fields:
        if field.name not in NULLABLE[table]:
            checks.append(F.when(F.col(field.name).isNull(),
                                 F.struct(F.lit(field.name).alias("c"), F.lit("NULL").alias("p"))))
    for column, allowed in ENUM_COLUMNS.get(table, {}).items():
        bad = F.col(column).isNotNull() & ~canon(column).isin(*allowed)
        checks.append(F.when(bad, F.struct(F.lit(column).alias("c"), F.lit("ENUM").alias("p"))))
    for column, limit in LENGTH_LIMITS.get(table, {}).items():
        bad = F.char_length(F.col(column)) > F.lit(limit)
        checks.append(F.when(bad, F.struct(F.lit(column).alias("c"), F.lit("LENGTH").alias("p"))))
    return F.array_compact(F.array(*checks))


def _domain_problems(df: DataFrame, table: str) -> DataFrame:
    """Rows of one table with a failed check, one output row per failure (copies not yet merged)."""
    rid = first_column(table)
    flagged = (df.select(F.col(rid).cast("bigint").alias("row_id"), row_problems(table).alias("_p"))
               .filter(F.size("_p") > 0))
    return (flagged.select(F.lit(table).alias("table_name"), "row_id", F.explode("_p").alias("_x"))
            .select("table_name", "row_id", F.col("_x.c").alias("column_name"),
                    F.col("_x.p").alias("problem")))


def domain_violations(df: DataFrame, table: str) -> DataFrame:
    """NULL, ENUM and LENGTH violations of one table: ``table_name, row_id, column_name, problem``.

    Each row's failed checks are gathered into an array and exploded, so the
    table is scanned once whatever the number of checks; the final distinct
    makes exact copies of a row count once.
    """
    return _domain_problems(df, table).distinct()


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Every null, ENUM and length violation in the six stored tables.

    The failures of all tables are stacked first, so one distinct (one
    shuffle of the few failing rows) serves them all.
    """
    out = None
    for table in STORED_TABLES:
        part = _domain_problems(tables[table], table)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def key_text(df: DataFrame, columns: list[str]) -> Column:
    """A key's compared value as text: trimmed lower-case text, ISO dates, joined by ``|``."""
    parts = []
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        if dtype == "string":
            parts.append(F.lower(F.trim(F.col(c))))
        elif dtype == "date":
            parts.append(date_text(c))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def _key_filter(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def key_entries(df: DataFrame, keys: list[list[str]]) -> Column:
    """A row's keys without a null part, as an array of structs ``key_name, key_value``."""
    return F.array_compact(F.array(*[
        F.when(_key_filter(columns), F.struct(F.lit(",".join(columns)).alias("key_name"), key_text(df, columns).alias("key_value")))
        for columns in keys]))


def _repeated(tables: dict[str, DataFrame], keys: dict[str, list[list[str]]]) -> DataFrame:
    """``table_name, key_name, key_value, copies`` of key values that more than one distinct row holds.

    Key values are counted over all rows first, which shuffles keys alone.
    Only the few rows whose value occurs more than once are then compared in
    full, as they may be copies of one row.
    """
    counted, out = None, None
    for table, df in tables.items():
        part = df.select(F.lit(table).alias("table_name"), F.explode(key_entries(df, keys[table])).alias("_k")).select("table_name", "_k.*")
        counted = part if counted is None else counted.unionByName(part)
    group = ["table_name", "key_name", "key_value"]
    often = stored_keys(counted.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*group))
    for table, df in tables.items():
        rows = df.select(F.lit(table).alias("table_name"), F.explode(key_entries(df, keys[table])).alias("_k"),
                         F.struct(*df.columns).alias("_row")).select("table_name", "_k.*", "_row")
        part = (rows.join(often, group, "left_semi").distinct()
                .groupBy(*group).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Values of one key held by two or more distinct rows of a table.

    Exact copies count once; a key with a null part never conflicts.
    """
    return _repeated({table: df}, {table: [columns]})


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of primary and unique keys that more than one distinct row holds, of all tables."""
    return _repeated({t: tables[t] for t in STORED_TABLES}, UNIQUE_KEYS)


def unique_violation_rows(df: DataFrame, table: str, repeated: DataFrame) -> DataFrame:
    """``row_id, key_name`` of rows of ``table`` that hold one of the ``repeated`` values of ``check_unique_keys``."""
    keys = UNIQUE_KEYS[table]
    dup = repeated.filter(F.col("table_name") == table).select("key_name", "key_value")
    rid = first_column(table)
    rows = (df.select(F.col(rid).cast("bigint").alias("row_id"), F.explode(key_entries(df, keys)).alias("_k"))
            .select("row_id", "_k.key_name", "_k.key_value"))
    return rows.join(dup, ["key_name", "key_value"], "left_semi").select("row_id", "key_name").distinct()


def references(table: str) -> Column:
    """A row's references as an array of structs ``column_name, parent, missing_id``."""
    return F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).cast("bigint").alias("missing_id"))
                     for child, column, parent, _ in FOREIGN_KEYS if child == table])


def missing_references(child: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``parent, missing_id`` of each distinct reference of ``table`` that matches no row of its parent.

    All of the table's references are gathered in one pass, and two sets of
    keys are compared, both far smaller than the rows.
    """
    used = child.select(F.explode(references(table)).alias("_r")).select("_r.parent", "_r.missing_id").filter("missing_id is not null").distinct()
    for parent, key in sorted({(parent, key) for name, _, parent, key in FOREIGN_KEYS if name == table}):
        known = parents[parent].select(F.lit(parent).alias("parent"), F.col(key).cast("bigint").alias("missing_id"))
        used = used.join(known, ["parent", "missing_id"], "left_anti")
    return used


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign keys name a loan or company that does not exist.

    Each table is read twice, whatever its number of references: once for the
    distinct ones, and once for the rows that hold a missing one.
    """
    out = None
    for table in dict.fromkeys(child for child, *_ in FOREIGN_KEYS):
        rows = (tables[table].select(F.col(first_column(table)).cast("bigint").alias("row_id"), F.explode(references(table)).alias("_r"))
                .select(F.lit(table).alias("table_name"), "row_id", "_r.*"))
        part = (rows.join(stored_keys(missing_references(tables[table], table, tables)), ["parent", "missing_id"], "left_semi")
                .select("table_name", "row_id", "column_name", "missing_id"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


# ---- reference SQL (DuckDB), stated from the same declarations --------------

def _domain_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        rid = first_column(table)
        for field in TABLES[table].fields:
            if field.name not in NULLABLE[table]:
                parts.append(f"SELECT '{table}', {rid}, '{field.name}', 'NULL' FROM {table} "
                             f"WHERE {field.name} IS NULL")
        for column, allowed in ENUM_COLUMNS.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', {rid}, '{column}', 'ENUM' FROM {table} "
                         f"WHERE {column} IS NOT NULL AND upper(trim({column})) NOT IN ({values})")
        for column, limit in LENGTH_LIMITS.get(table, {}).items():
            parts.append(f"SELECT '{table}', {rid}, '{column}', 'LENGTH' FROM {table} "
                         f"WHERE length({column}) > {limit}")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM ({body}) AS v(table_name, row_id, column_name, problem)"


def _key_sql(table: str, columns: list[str]) -> str:
    texts = []
    for c in columns:
        kind = TABLES[table][c].dataType.typeName()
        texts.append(f"lower(trim({c}))" if kind == "string" else
                     f"strftime({c}, '%Y-%m-%d')" if kind == "date" else f"CAST({c} AS VARCHAR)")
    return " || '|' || ".join(texts)


def _unique_sql() -> str:
    parts = []
    for table in STORED_TABLES:
        for columns in UNIQUE_KEYS[table]:
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in columns)
            parts.append(f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS key_name, "
                         f"{_key_sql(table, columns)} AS key_value, count(*) AS copies "
                         f"FROM (SELECT DISTINCT * FROM {table}) d WHERE {not_null} GROUP BY 3 HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _references_sql() -> str:
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        rid = first_column(child)
        parts.append(f"SELECT DISTINCT '{child}' AS table_name, c.{rid} AS row_id, '{column}' AS column_name, "
                     f"c.{column} AS missing_id FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})")
    return "\nUNION ALL\n".join(parts)


CHECK_DOMAINS_SQL = _domain_sql()
CHECK_UNIQUE_KEYS_SQL = _unique_sql()
CHECK_REFERENCES_SQL = _references_sql()


def _violations_sql() -> str:
    rows = []
    for table in STORED_TABLES:
        rid = first_column(table)
        for columns in UNIQUE_KEYS[table]:
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in columns)
            rows.append(f"SELECT '{table}', {rid}, 'UNIQUE' FROM {table} WHERE {not_null} AND {_key_sql(table, columns)} IN "
                        f"(SELECT key_value FROM ({CHECK_UNIQUE_KEYS_SQL}) u WHERE u.table_name = '{table}' "
                        f"AND u.key_name = '{','.join(columns)}')")
    return ("SELECT table_name, row_id, 'DOMAIN' FROM (" + CHECK_DOMAINS_SQL + ") d UNION "
            "SELECT table_name, row_id, 'REFERENCE' FROM (" + CHECK_REFERENCES_SQL + ") r UNION "
            + " UNION ".join(rows))


def raw_extract_load_sql() -> str:
    """Reference SQL of the load's counts: rows read, rows after exact copies, violations."""
    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written" for t in STORED_TABLES)
    return (f"WITH c AS ({counts}), v AS (SELECT table_name, count(*) AS violations FROM ("
            f"{_violations_sql()}) x(table_name, row_id, kind) GROUP BY 1) "
            "SELECT c.table_name, c.rows_read, c.rows_written, coalesce(v.violations, 0) AS violations "
            "FROM c LEFT JOIN v ON v.table_name = c.table_name")


RAW_EXTRACT_LOAD_SQL = raw_extract_load_sql()
