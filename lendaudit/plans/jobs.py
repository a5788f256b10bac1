"""Jobs that write tables: audit runs, report export, accrual close, posting, loading.

Each job reads the current snapshot of the table it changes (or the raw
extract the first time), computes the whole new table as one plan, and
writes it once as a new snapshot (see ``lendaudit.plans.storage``).  The
written result is read back, which also cuts the lineage for what follows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendaudit.functions import canon, date_lit, month_start, timestamp_lit, wide_money
from lendaudit.operators import (
    accrual, cashflow, enforcement, findings, matching, postings, quality, reports, rules,
    strict_posting,
)
from lendaudit.operators import companies as company_merge
from lendaudit.operators.ledger import LEDGER_COLUMNS, distinct_ledger
from lendaudit.operators.loan_ranges import LoanRanges
from lendaudit.operators.skew import balanced_join, stored_keys
from lendaudit.plans import storage
from lendaudit.sources.schemas import (
    ENUM_COLUMNS, STORED_TABLES, TABLES, first_column,
)

Day = str | dt.date

# Writer options giving the CSV dialect of Python's csv module: header line,
# comma separator, minimal quoting with doubled quotes, CRLF line ends, null
# and empty text as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# ---- audit -----------------------------------------------------------------

def audit_findings_after_run(loans: DataFrame, schedule: DataFrame, txns: DataFrame, accruals: DataFrame,
                             earlier: DataFrame, start: Day, end: Day, run_ts: str,
                             keep_hours: int = 24) -> DataFrame:
    """The findings table after one audit run, as a plan (nothing is written).

    Earlier findings created within ``keep_hours`` before ``run_ts`` are
    dropped; the five rules' findings are added with ``created_at = run_ts``
    and ids above every earlier id, rule by rule.
    """
    kept = findings.purge_recent_findings(earlier, run_ts, keep_hours)
    start_id = earlier.agg(F.coalesce(F.max("finding_id"), F.lit(0))).scalar()
    new = findings.number_findings(rules.all_rules(loans, schedule, txns, accruals, start, end), start_id)
    new = new.withColumn("created_at", timestamp_lit(run_ts))
    return kept.select(*findings.FINDINGS_COLUMNS).unionByName(new.select(*findings.FINDINGS_COLUMNS))


def audit_run(spark: SparkSession, loans: DataFrame, schedule: DataFrame, txns: DataFrame,
              accruals: DataFrame, extract_findings: DataFrame, findings_root: str,
              start: Day, end: Day, run_ts: str) -> DataFrame:
    """Run the audit and write the findings table as a new complete snapshot.

    The run starts from the current snapshot under ``findings_root`` (the
    extract the first time).  A rerun at the same ``run_ts`` drops the
    previous run's findings before adding its own, so it replaces them.
    """
    earlier = storage.read_current(spark, findings_root, extract_findings)
    table = audit_findings_after_run(loans, schedule, txns, accruals, earlier, start, end, run_ts)
    path = storage.write_snapshot(table, findings_root)
    return spark.read.parquet(path)


REPORT_ORDER = ["audit_findings", "cashflow_summary", "schedule_vs_paid", "late_repayments"]


def audit_export_reports(spark: SparkSession, loans: DataFrame, schedule: DataFrame, txns: DataFrame,
                         accruals: DataFrame, extract_findings: DataFrame, findings_root: str,
                         out_dir: str, start: Day, end: Day, run_ts: str) -> DataFrame:
    """Run the audit, then write four CSV reports and return their row counts.

    Each report is an ordered folder of part files written by the executors;
    no report row passes through the driver.  Every export goes to a new run
    folder under ``out_dir`` and supersedes the earlier ones, which are left
    in place.  Returns ``report, row_count`` (header lines excluded).
    """
    table = audit_run(spark, loans, schedule, txns, accruals, extract_findings, findings_root,
                      start, end, run_ts)
    return write_reports(table, loans, schedule, txns, storage.next_run_folder(spark, out_dir))


def write_reports(findings_table: DataFrame, loans: DataFrame, schedule: DataFrame, txns: DataFrame, run_dir: str) -> DataFrame:
    """Write the four reports as CSV folders below ``run_dir`` and return their row counts.

    The two long reports are put in order by dealing their tables to ranges of
    loans, so that only the tables' rows are shuffled and not the reports'.
    """
    spark = findings_table.sparkSession
    ranges = LoanRanges((txns, "txn_date"), (schedule, "due_date"))
    views = {
        "audit_findings": reports.findings_report(findings_table, loans),
        "cashflow_summary": reports.cashflow_summary(loans, txns, ranges).orderBy("loan_id"),
        "schedule_vs_paid": reports.schedule_vs_paid(schedule, loans, txns, ranges)
        .sortWithinPartitions("loan_id", "due_date", "expected_due"),
        "late_repayments": reports.late_repayments(txns, loans, schedule, ranges=ranges)
        .sortWithinPartitions("loan_id", "repayment_date", "due_date", "amount"),
    }
    counts = []
    for name in REPORT_ORDER:
        path = f"{run_dir}/{name}.csv"
        views[name].write.options(**CSV_OPTIONS).csv(path)
        written = spark.read.options(**{k: CSV_OPTIONS[k] for k in ("header", "sep", "quote", "escape")}) \
            .option("multiLine", "true").csv(path)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def incremental_audit(loans: DataFrame, schedule: DataFrame, txns: DataFrame, accruals: DataFrame,
                      start: Day, end: Day, since: str) -> DataFrame:
    """The five rules' findings for the loans touched by ledger rows recorded since ``since``.

    Every rule is computed per loan, so cutting each input to the touched
    loans gives exactly the full audit's findings for them.  The ledger cut
    is a balanced semi-join, as one loan can hold a large share of the rows.
    """
    touched = (txns.filter(F.col("created_at") >= timestamp_lit(since)).select("loan_id").distinct())
    t = balanced_join(txns, touched, ["loan_id"], how="left_semi", spread=F.xxhash64("txn_id"))
    s = schedule.join(touched, "loan_id", "left_semi")
    a = accruals.join(touched, "loan_id", "left_semi")
    lo = loans.join(touched, "loan_id", "left_semi")
    return rules.all_rules(lo, s, t, a, start, end)


# ---- accrual ---------------------------------------------------------------

def monthly_accrual_close(spark: SparkSession, loans: DataFrame, schedule: DataFrame,
                          extract_accruals: DataFrame, accruals_root: str, month: Day) -> DataFrame:
    """Accrue one month for every active loan, merge it, and write the table as a snapshot.

    Running it twice for one month gives the same table: the second merge
    replaces the first one's rows and keeps their ids.
    """
    current = storage.read_current(spark, accruals_root, extract_accruals)
    fresh = accrual.accrue_month(loans, schedule, current, month)
    path = storage.write_snapshot(accrual.upsert_accruals(current, fresh), accruals_root)
    return spark.read.parquet(path)


def accrual_backfill(spark: SparkSession, loans: DataFrame, schedule: DataFrame,
                     extract_accruals: DataFrame, accruals_root: str, first: Day, last: Day) -> DataFrame:
    """Accrue and merge consecutive months in one job, written once as a snapshot.

    Equal to the monthly close run once per month in order: each month's
    fresh rows replace the stored rows of that month, so one merge of all the
    range's rows gives the same table.  A stopped run writes no complete
    snapshot, and a restart recomputes from the same current table.
    """
    current = storage.read_current(spark, accruals_root, extract_accruals)
    fresh = accrual.accrue_range(loans, schedule, current, first, last)
    path = storage.write_snapshot(accrual.upsert_accruals(current, fresh), accruals_root)
    return spark.read.parquet(path)


# ---- posting ---------------------------------------------------------------

OUTCOME_COLUMNS = ["seq", "outcome", "reason", "txn_id"]
LOG_PREFIX = "load-"
BATCH_DIR = "batch="  # batch folders are partitions of the posting log


def posting_log(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Every committed posting batch: outcome per seq, with the ledger columns of accepted ones."""
    paths = [f"{state_root}/log/{n}" for n in storage.child_folders(spark, f"{state_root}/log")
             if storage.holds_rows(spark, f"{state_root}/log/{n}")]
    if not paths:
        return None
    return spark.read.option("basePath", f"{state_root}/log").parquet(*paths).drop("batch")


def ledger_table(spark: SparkSession, extract_ledger: DataFrame, state_root: str) -> DataFrame:
    """The ledger: the extract plus every accepted posting appended since."""
    log = posting_log(spark, state_root)
    if log is None:
        return extract_ledger
    posted = log.filter(F.col("outcome") == "ACCEPTED").select(*LEDGER_COLUMNS)
    return extract_ledger.select(*LEDGER_COLUMNS).unionByName(posted)


def quarantine_table(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Postings that were not posted, with their reason; in a refused batch only the bad ones have one."""
    log = posting_log(spark, state_root)
    return None if log is None else log.filter(F.col("outcome") != "ACCEPTED")


def committed_batch(spark: SparkSession, state_root: str, batch_name: str) -> bool:
    """Whether some attempt of ``batch_name`` has committed to the posting log."""
    root = f"{state_root}/log"
    return any(storage.is_complete(spark, f"{root}/{n}")
               for n in storage.child_folders(spark, root)
               if n.startswith(f"{BATCH_DIR}{batch_name}-a"))


def post_batch(spark: SparkSession, feed: DataFrame, loans: DataFrame, companies: DataFrame,
               extract_ledger: DataFrame, state_root: str, run_ts: str, batch_name: str) -> None:
    """Validate one batch of postings and commit it to the posting log.

    Seqs already committed by an earlier batch are skipped, and a batch name
    that has already committed is not posted again, so a rerun or a replayed
    micro-batch never posts a seq twice.  Accepted rows go to the
    ``outcome=ACCEPTED`` part of the batch folder (the rows appended to the
    ledger), rejected ones with their reason to ``outcome=REJECTED`` (the
    quarantine), in one write that commits atomically.  An attempt that
    stopped before committing is ignored and the batch is written afresh
    beside it.
    """
    if committed_batch(spark, state_root, batch_name):
        return
    log = posting_log(spark, state_root)
    if log is not None:
        feed = feed.join(log.select("seq").distinct(), "seq", "left_anti")
    ledger = ledger_table(spark, extract_ledger, state_root)
    # The accepted and the rejected postings are both taken from the stored rows, so the checks run once.
    checked = postings.check_postings(feed, loans, companies, ledger).checkpoint()
    start_id = ledger.agg(F.coalesce(F.max("txn_id"), F.lit(0))).scalar()
    accepted = accepted_entries(checked, start_id, run_ts)
    rejected = refused_entries(checked.filter(F.col("reason").isNotNull()), "REJECTED")
    commit_entries(accepted.unionByName(rejected), state_root, batch_name)


_GIVEN = ["batch_id", "received_at", "given_txn_type", "given_amount"]


def _with_given(checked: DataFrame) -> DataFrame:
    return checked.withColumns({"given_txn_type": F.col("txn_type"), "given_amount": F.col("amount")})


def accepted_entries(checked: DataFrame, start_id: int, run_ts: str) -> DataFrame:
    """Posting-log entries of the postings without a reason: their new ledger rows.  ``checked`` is a stored table."""
    rows = postings.accepted_ledger_rows(_with_given(checked), start_id, run_ts, keep=_GIVEN, stored=True)
    return rows.select("seq", F.lit("ACCEPTED").alias("outcome"), F.lit(None).cast("string").alias("reason"),
                       *_GIVEN, *LEDGER_COLUMNS)


def refused_entries(checked: DataFrame, outcome: str) -> DataFrame:
    """Posting-log entries of postings that are not posted, as they were given."""
    columns = []
    for field in TABLES["loan_transactions"].fields:
        unset = field.name in ("txn_id", "created_at", "amount")
        columns.append((F.lit(None) if unset else F.col(field.name)).cast(field.dataType).alias(field.name))
    return _with_given(checked).select("seq", F.lit(outcome).alias("outcome"), "reason", *_GIVEN, *columns)


def commit_entries(entries: DataFrame, state_root: str, batch_name: str) -> None:
    """Add entries to the posting log in one write, beside earlier attempts that stopped."""
    root = f"{state_root}/log"
    attempts = [n for n in storage.child_folders(entries.sparkSession, root) if n.startswith(f"{BATCH_DIR}{batch_name}-a")]
    target = f"{root}/{BATCH_DIR}{batch_name}-a{len(attempts) + 1:03d}"
    entries.write.mode("errorifexists").partitionBy("outcome").parquet(target)


def posting_outcomes(spark: SparkSession, feed: DataFrame, state_root: str) -> DataFrame:
    """Outcome, reason and ledger id of every distinct seq of ``feed``."""
    log = posting_log(spark, state_root)
    if log is None:  # nothing has been posted yet
        return spark.createDataFrame([], "seq bigint, outcome string, reason string, txn_id bigint")
    seqs = feed.select("seq").distinct()
    return seqs.join(log.select(*OUTCOME_COLUMNS), "seq").select(*OUTCOME_COLUMNS)


def next_load(spark: SparkSession, state_root: str) -> str:
    """A name for the next load in the posting log."""
    prefix = BATCH_DIR + LOG_PREFIX
    used = [int(n[len(prefix):len(prefix) + 6]) for n in storage.child_folders(spark, f"{state_root}/log")
            if n.startswith(prefix) and n[len(prefix):len(prefix) + 6].isdigit()]
    return f"{LOG_PREFIX}{(max(used) if used else 0) + 1:06d}"


def posting_batch_load(spark: SparkSession, feed: DataFrame, loans: DataFrame, companies: DataFrame,
                       extract_ledger: DataFrame, state_root: str, run_ts: str) -> DataFrame:
    """Validate a posting feed, append the accepted ones to the ledger, quarantine the rest."""
    batch = next_load(spark, state_root)
    post_batch(spark, feed, loans, companies, extract_ledger, state_root, run_ts, batch)
    return posting_outcomes(spark, feed, state_root)


def strict_load(spark: SparkSession, feed: DataFrame, loans: DataFrame, companies: DataFrame,
                extract_ledger: DataFrame, state_root: str, run_ts: str) -> DataFrame:
    """Post each batch of a feed whole or not at all, and report every batch's outcome.

    The ledger rows of the posted batches and all postings of the refused ones
    (with outcome ``REFUSED``, each with its own reason, if any) go to the
    posting log in one write.  So a stopped load has posted nothing, and a
    repeated load skips what the log holds and reports it again.  A refused
    batch leaves its references free; a corrected batch comes with new seqs.

    Returns ``batch_id, outcome, posted_rows, first_bad_seq, reason``.
    """
    log = posting_log(spark, state_root)
    fresh = feed if log is None else feed.join(log.select("seq").distinct(), "seq", "left_anti")
    ledger = ledger_table(spark, extract_ledger, state_root)
    judged = strict_posting.judge_batches(fresh, loans, companies, ledger).checkpoint()
    start_id = ledger.agg(F.coalesce(F.max("txn_id"), F.lit(0))).scalar()
    entries = accepted_entries(judged.filter("posted"), start_id, run_ts).unionByName(
        refused_entries(judged.filter("not posted"), "REFUSED"))
    commit_entries(entries, state_root, next_load(spark, state_root))
    log = posting_log(spark, state_root)
    if log is None:  # an empty feed
        return strict_posting.batch_outcomes(judged)
    seen = log.join(feed.select("seq").distinct(), "seq", "left_semi")
    return strict_posting.batch_outcomes(seen.withColumn("posted", F.col("outcome") == "ACCEPTED"))


def post_one_batch(spark: SparkSession, batch: DataFrame, loans: DataFrame, companies: DataFrame,
                   extract_ledger: DataFrame, state_root: str, run_ts: str) -> None:
    """Post a single batch, or fail with its first bad posting and leave everything as it was."""
    judged = strict_posting.judge_batches(batch, loans, companies, ledger_table(spark, extract_ledger, state_root))
    bad = judged.filter(F.col("reason").isNotNull()).orderBy("seq").first()
    if bad:
        raise postings.BadPosting(f"batch {bad.batch_id}, posting {bad.seq}: {bad.reason}")
    strict_load(spark, batch, loans, companies, extract_ledger, state_root, run_ts)


# ---- loading ---------------------------------------------------------------

def violation_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, column_name, problem`` for every domain, key and reference violation."""
    dom = quality.check_domains(tables)
    refs = quality.check_references(tables).select(
        "table_name", "row_id", "column_name", F.lit("REFERENCE").alias("problem"))
    repeated = stored_keys(quality.check_unique_keys(tables))
    keys = None
    for table in STORED_TABLES:
        rows = quality.unique_violation_rows(tables[table], table, repeated).select(
            F.lit(table).alias("table_name"), "row_id", F.col("key_name").alias("column_name"),
            F.lit("UNIQUE").alias("problem"))
        keys = rows if keys is None else keys.unionByName(rows)
    return dom.unionByName(refs).unionByName(keys)


def violation_kind(problem):
    return F.when(problem.isin("NULL", "ENUM", "LENGTH"), "DOMAIN").otherwise(problem)


def raw_extract_load(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load the six raw extracts into typed tables plus a violations table.

    Each extract is read with its declared schema, exact copies are dropped,
    and ENUM text is trimmed and upper-cased; nothing else changes.  Every
    load writes a new complete snapshot of each table, so a rerun gives the
    same tables.  Returns ``table_name, rows_read, rows_written, violations``.
    """
    from lendaudit.sources import read_table

    raw = {t: read_table(spark, folder, t) for t in STORED_TABLES}
    stats = []
    violations = violation_rows(raw)
    vpath = storage.write_snapshot(violations, f"{out_root}/violations")
    written_v = spark.read.parquet(vpath)
    per_table = (written_v.select("table_name", "row_id", violation_kind(F.col("problem")).alias("kind"))
                 .distinct().groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")))
    for table in STORED_TABLES:
        df = raw[table].distinct()
        for column in ENUM_COLUMNS.get(table, {}):
            df = df.withColumn(column, canon(column))
        path = storage.write_snapshot(df.select(*[f.name for f in TABLES[table].fields]), f"{out_root}/{table}")
        stats.append((table, raw[table].count(), spark.read.parquet(path).count()))
    counts = spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_written bigint")
    return (counts.join(per_table, "table_name", "left")
            .select("table_name", "rows_read", "rows_written",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


def load_enforced(tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write the six tables with only the rows that their declared constraints allow.

    Accepted rows go to a new snapshot of ``out_root/TABLE``, refused ones in
    full, with their reason, to one of ``out_root/refused/TABLE``.  Returns one
    row per refused row: ``table_name, row_id, reason``.
    """
    refused: list[DataFrame] = []

    def store(table: str, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
        read = accepted.sparkSession.read
        listed = read.parquet(storage.write_snapshot(rejected, f"{out_root}/refused/{table}"))
        refused.append(listed.select(F.lit(table).alias("table_name"), F.col(first_column(table)).cast("bigint").alias("row_id"), "reason"))
        return read.parquet(storage.write_snapshot(accepted, f"{out_root}/{table}"))

    enforcement.enforce(tables, store)
    return reduce(DataFrame.unionByName, refused)


def merge_companies(companies: DataFrame, loans: DataFrame, txns: DataFrame, out_root: str) -> DataFrame:
    """Merge companies of one name and write companies, loans and ledger with the ids that are kept.

    Each table is a new snapshot below ``out_root``.  Returns one row per
    removed company: ``company_id, kept_company_id, loans, ledger_rows``.
    """
    merged = company_merge.duplicate_companies(companies).checkpoint()
    storage.write_snapshot(companies.join(merged, "company_id", "left_anti"), f"{out_root}/companies")
    storage.write_snapshot(company_merge.replace_companies(loans, company_merge.LOAN_PARTIES, merged), f"{out_root}/loans")
    storage.write_snapshot(company_merge.replace_companies(txns, company_merge.LEDGER_PARTIES, merged), f"{out_root}/loan_transactions")
    return company_merge.merge_report(merged, loans, txns)


def match_entries(entries: DataFrame, txns: DataFrame, root: str) -> DataFrame:
    """Match movements keyed by hand with the ledger, and write those that it lacks to a table of their own."""
    matched = matching.match_manual_entries(entries, txns).checkpoint()
    open_ids = matched.filter("ledger_txn_id is null").select("txn_id")
    storage.write_snapshot(entries.join(open_ids, "txn_id", "left_semi").select(*entries.columns), root)
    return matched


def company_statements(txns: DataFrame, root: str) -> DataFrame:
    """Write all companies' statements as a table in which one company's rows lie together.

    Rows are dealt by ranges of company and date and sorted, so a reader of one
    company skips the other files and row groups by their statistics, and a
    large company's statement still spans several files.
    """
    order = ["company_id", "txn_date", "txn_id"]
    rows = cashflow.company_statements(txns).checkpoint()
    return txns.sparkSession.read.parquet(storage.write_snapshot(rows.repartitionByRange(*order).sortWithinPartitions(*order), root))


def ledger_by_month(txns: DataFrame) -> DataFrame:
    """The distinct ledger with its partition column ``txn_month`` (first day of the month)."""
    return (txns.dropDuplicates(["txn_id"]).select(*LEDGER_COLUMNS)
            .withColumn("txn_month", month_start("txn_date")))


def write_ledger_months(txns: DataFrame, table_path: str, months: list[Day] | None = None) -> None:
    """Write the ledger partitioned by month; with ``months``, replace only those partitions.

    Partition overwrite is dynamic, so a rewrite of some months leaves every
    other month's files untouched.  The rows are rebalanced by month rather
    than hash-partitioned on it: adaptive execution splits a large month over
    several tasks of about the advisory size and merges small ones, so no
    single task writes a whole month.
    """
    if months is not None:  # date ranges reach the scan, so only these months' rows are read and de-duplicated
        wanted = F.lit(False)
        for m in months:
            first = month_start(date_lit(m))
            wanted = wanted | ((F.col("txn_date") >= first) & (F.col("txn_date") < F.add_months(first, 1)))
        txns = txns.filter(wanted)
    (ledger_by_month(txns).hint("rebalance", "txn_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("txn_month").parquet(table_path))


def month_partition_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows and total amount per month partition of a written ledger table."""
    t = spark.read.parquet(table_path)
    return (t.groupBy(F.col("txn_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"), wide_money(F.sum("amount")).alias("amount_total")))


def ledger_month_partitions(spark: SparkSession, txns: DataFrame, table_path: str) -> DataFrame:
    """Write the ledger partitioned by month, without exact copies, and report rows per month."""
    write_ledger_months(txns, table_path)
    return month_partition_report(spark, table_path)


# ---- reference SQL (DuckDB) for the default parameters ---------------------

MONTHLY_ACCRUAL_CLOSE_SQL = accrual.UPSERT_ACCRUALS_SQL
ACCRUAL_BACKFILL_SQL = accrual.upsert_accruals_sql(accrual.ACCRUE_RANGE_SQL)

LEDGER_MONTH_PARTITIONS_SQL = """
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(24,2)) AS amount_total
FROM (SELECT DISTINCT * FROM loan_transactions) l GROUP BY 1"""
