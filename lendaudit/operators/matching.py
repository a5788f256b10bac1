"""Matching movements keyed by hand with ledger rows that already record them, one to one.

An entry matches a ledger row of the same loan, type and amount dated at most
``MOST_DAYS`` apart.  Pairs are made closest first, then by the lower entry id,
then by the lower ledger id.

Pairs of the same day come first and need no search: the day's first entry gets
its first ledger row, the second the second, and so on.  That settles most
entries.  For those left over, only as many ledger rows of a nearby day are
kept as entries could still claim, so what is then matched step by step is
bounded by the open entries of one loan and amount around one date.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendaudit.functions import canon
from lendaudit.operators.ledger import distinct_ledger

MOST_DAYS = 3
_KEY = ["loan_id", "txn_type", "amount"]


def _closest_first(table: pa.Table) -> pa.Table:
    """Match the open entries and ledger rows of one group: always the closest pair still possible."""
    rows = table.select(["side", "txn_id", "day"]).to_pylist()
    entries = [(r["txn_id"], r["day"]) for r in rows if r["side"] == 0]
    by_day: dict[int, list[int]] = {}
    for r in rows:
        if r["side"] == 1:
            by_day.setdefault(r["day"], []).append(r["txn_id"])
    pairs = sorted((abs(shift), entry, row, shift) for entry, day in entries for shift in range(-MOST_DAYS, MOST_DAYS + 1)
                   for row in by_day.get(day + shift, []))
    used_entries, used_rows, out = set(), set(), []
    for _, entry, row, shift in pairs:
        if entry not in used_entries and row not in used_rows:
            used_entries.add(entry)
            used_rows.add(row)
            out.append((entry, row, shift))
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"txn_id": pa.array(columns[0], pa.int64()), "ledger_txn_id": pa.array(columns[1], pa.int64()),
                     "days_apart": pa.array(columns[2], pa.int32())})


def match_manual_entries(entries: DataFrame, txns: DataFrame) -> DataFrame:
    """Each entry's ledger row and the days from the entry to it, or nulls: ``txn_id, ledger_txn_id, days_apart``.

    Entries with a null loan, type, amount or date match nothing.
    """
    given = entries.select("txn_id", *[canon(c).alias(c) if c == "txn_type" else c for c in _KEY], "txn_date").checkpoint()
    rows = distinct_ledger(txns).select("txn_id", *_KEY, "txn_date")
    # Only ledger rows near an entry of their loan and amount can matter.
    near = (given.select(*_KEY, F.explode(F.sequence(F.date_sub("txn_date", MOST_DAYS), F.date_add("txn_date", MOST_DAYS))).alias("txn_date"))
            .groupBy(*_KEY, "txn_date").agg(F.count(F.lit(1)).alias("_claims")))
    rows = rows.join(near, [*_KEY, "txn_date"])
    place = F.row_number().over(Window.partitionBy("side", *_KEY, "txn_date").orderBy("txn_id"))
    both = (given.filter(" and ".join(f"{c} is not null" for c in (*_KEY, "txn_date"))).withColumn("side", F.lit(0))
            .unionByName(rows.withColumn("side", F.lit(1)), allowMissingColumns=True).withColumn("_place", place))
    both = both.filter("side = 0 or _place <= _claims")  # as many rows of a day as entries could claim
    twin = Window.partitionBy(*_KEY, "txn_date", "_place")
    both = both.withColumn("_entry", F.min(F.when(F.col("side") == 0, F.col("txn_id"))).over(twin)).withColumn(
        "_row", F.min(F.when(F.col("side") == 1, F.col("txn_id"))).over(twin)).checkpoint()
    same_day = both.filter("side = 0 and _row is not null").select("txn_id", F.col("_row").alias("ledger_txn_id"), F.lit(0).alias("days_apart"))
    left = both.filter("_entry is null or _row is null")
    # Days further apart than a match can reach are matched separately.
    by_day = Window.partitionBy(*_KEY).orderBy("txn_date")
    gap = F.datediff("txn_date", F.lag("txn_date").over(by_day)) > MOST_DAYS
    left = left.select("side", "txn_id", *_KEY, "txn_date", F.unix_date("txn_date").alias("day"), F.coalesce(gap, F.lit(False)).cast("int").alias("_new"))
    left = left.withColumn("_group", F.sum("_new").over(by_day))
    later = left.groupBy(*_KEY, "_group").applyInArrow(_closest_first, "txn_id long, ledger_txn_id long, days_apart int")
    return given.select("txn_id").join(same_day.unionByName(later), "txn_id", "left")
