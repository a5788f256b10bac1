"""Findings: purge before a run, numbering, and reports over earlier runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import canon, date_lit, month_start, parse_utc, timestamp_lit, utc_date, wide_money
from lendaudit.operators.ids import assign_ids
from lendaudit.operators.rules import RULES
from lendaudit.sources.schemas import AUDIT_FINDINGS

Day = str | dt.date
FINDINGS_COLUMNS = [f.name for f in AUDIT_FINDINGS.fields]


def purge_recent_findings(findings: DataFrame, run_ts: str, keep_hours: int = 24) -> DataFrame:
    """Findings created strictly before ``run_ts`` less ``keep_hours``; newer ones are dropped.

    An audit run removes these before adding its own, whatever window
    produced them, so a same-day rerun replaces its findings.
    """
    cut = timestamp_lit(run_ts) - F.expr(f"INTERVAL {int(keep_hours)} HOURS")
    return findings.filter(F.col("created_at") < cut)


def rule_order(c: str | Column) -> Column:
    """Position of a rule code in the run order (R001 first)."""
    return F.array_position(F.array(*[F.lit(code) for code, _ in RULES]), F.col(c) if isinstance(c, str) else c)


def number_findings(new: DataFrame, start: int | Column, buckets: int | None = None) -> DataFrame:
    """Give new findings ids ``start + 1`` to ``start + n``, every rule's below the next rule's."""
    return assign_ids(new, "finding_id", start, order_by=["loan_id", "details"],
                      group_by=rule_order("rule_code"), buckets=buckets)


def findings_by_rule_month(findings: DataFrame) -> DataFrame:
    """Count of findings and total delta per rule, severity and UTC month raised."""
    return (findings.groupBy(canon("rule_code").alias("rule_code"), canon("severity").alias("severity"),
                             month_start(utc_date("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("findings"), wide_money(F.sum("delta_value")).alias("delta_total")))


def loan_findings_profile(findings: DataFrame) -> DataFrame:
    """Per loan: findings by rule, distinct run days, first and last seen."""
    code = canon("rule_code")
    return findings.groupBy("loan_id").agg(
        *[F.count(F.when(code == r, True)).alias(r.lower()) for r, _ in RULES],
        F.countDistinct(utc_date("created_at")).alias("run_days"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))


def findings_run_diff(findings: DataFrame, previous_day: Day, current_day: Day) -> DataFrame:
    """Which finding identities are NEW, PERSISTING or RESOLVED between two audit days.

    Identities of both days are stacked with a flag and aggregated once,
    instead of a full outer join.
    """
    day = utc_date("created_at")
    wanted = F.lit(False)
    for d in (previous_day, current_day):  # ranges of the stored column, which reach the scan
        start = parse_utc(str(d))
        wanted = wanted | F.col("created_at").between(timestamp_lit(start), timestamp_lit(start + dt.timedelta(days=1)))
    rows = (findings.filter(wanted & day.isin(date_lit(previous_day), date_lit(current_day)))
            .select("loan_id", "rule_code", "details", (day == date_lit(current_day)).alias("_cur")))
    agg = rows.groupBy("loan_id", "rule_code", "details").agg(
        F.max(F.col("_cur").cast("int")).alias("_on_cur"), F.min(F.col("_cur").cast("int")).alias("_on_prev_only"))
    change = (F.when((F.col("_on_cur") == 1) & (F.col("_on_prev_only") == 1), "NEW")
              .when(F.col("_on_cur") == 0, "RESOLVED").otherwise("PERSISTING"))
    return agg.select("loan_id", "rule_code", "details", change.alias("change"))


def findings_review_sample(findings: DataFrame, per_rule: int, seed: int, buckets: int = 64) -> DataFrame:
    """A seeded random sample of up to ``per_rule`` findings of each rule code.

    Each finding gets a pseudo-random key from its id and the seed; the
    sample is the ``per_rule`` smallest keys of each rule.  They are found in
    two steps, first within hash buckets of a rule and then among the few
    survivors, so no task sorts a whole rule's findings.  The limit is the
    sampling itself.
    """
    keyed = (findings.select("finding_id", "rule_code")
             .dropDuplicates(["finding_id"])
             .withColumn("_k", F.xxhash64(F.col("finding_id"), F.lit(seed)))
             .withColumn("_b", F.pmod(F.col("_k"), F.lit(buckets))))
    w1 = Window.partitionBy("rule_code", "_b").orderBy("_k", "finding_id")
    first = keyed.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= per_rule)
    w2 = Window.partitionBy("rule_code").orderBy("_k", "finding_id")
    return (first.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= per_rule)
            .select("finding_id", "rule_code"))


# ---- reference SQL (DuckDB) for the default parameters ---------------------

PURGE_RECENT_FINDINGS_SQL = """
SELECT * FROM audit_findings WHERE created_at < TIMESTAMPTZ '2026-06-30 00:00:00+00'"""

_UTC_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"

FINDINGS_BY_RULE_MONTH_SQL = f"""
SELECT upper(trim(rule_code)) AS rule_code, upper(trim(severity)) AS severity,
       CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month, count(*) AS findings,
       CAST(sum(delta_value) AS DECIMAL(24,2)) AS delta_total
FROM audit_findings GROUP BY 1, 2, 3"""

LOAN_FINDINGS_PROFILE_SQL = f"""
SELECT loan_id,
       count(*) FILTER (WHERE upper(trim(rule_code)) = 'R001') AS r001,
       count(*) FILTER (WHERE upper(trim(rule_code)) = 'R002') AS r002,
       count(*) FILTER (WHERE upper(trim(rule_code)) = 'R003') AS r003,
       count(*) FILTER (WHERE upper(trim(rule_code)) = 'R004') AS r004,
       count(*) FILTER (WHERE upper(trim(rule_code)) = 'R005') AS r005,
       count(DISTINCT {_UTC_DAY}) AS run_days, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM audit_findings GROUP BY loan_id"""

FINDINGS_RUN_DIFF_SQL = f"""
WITH p AS (SELECT DISTINCT loan_id, rule_code, details FROM audit_findings WHERE {_UTC_DAY} = DATE '2026-06-22'),
c AS (SELECT DISTINCT loan_id, rule_code, details FROM audit_findings WHERE {_UTC_DAY} = DATE '2026-06-29')
SELECT coalesce(c.loan_id, p.loan_id) AS loan_id, coalesce(c.rule_code, p.rule_code) AS rule_code,
       coalesce(c.details, p.details) AS details,
       CASE WHEN p.loan_id IS NULL THEN 'NEW' WHEN c.loan_id IS NULL THEN 'RESOLVED' ELSE 'PERSISTING' END AS change
FROM c FULL OUTER JOIN p ON c.loan_id = p.loan_id AND c.rule_code = p.rule_code AND c.details = p.details"""
