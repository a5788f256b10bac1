"""Hand-keyed movements matched one to one, against a search over all pairs."""

from __future__ import annotations

import random
from datetime import timedelta

from lendaudit.plans import jobs, runs, storage
from lendaudit.sources import read_table
from tests import seed
from tests.helpers import rows_of, spark_frame


def closest_pairs(entries, txns):
    rows = {t["txn_id"]: t for t in txns}.values()
    key = lambda r: (r["loan_id"], r["txn_type"].strip().upper(), r["amount"])
    pairs = sorted((abs((t["txn_date"] - e["txn_date"]).days), e["txn_id"], t["txn_id"], (t["txn_date"] - e["txn_date"]).days)
                   for e in entries for t in rows if key(e) == key(t) and abs((t["txn_date"] - e["txn_date"]).days) <= 3)
    found, used = {}, set()
    for _, entry, row, apart in pairs:
        if entry not in found and row not in used:
            found[entry] = (row, apart)
            used.add(row)
    return sorted(((e["txn_id"], *found.get(e["txn_id"], (None, None))) for e in entries), key=repr)


def test_equals_a_search_over_all_pairs(spark, scratch_dir):
    rng = random.Random(8)

    def rows(n, first, days):
        return [seed._txn(first + i, rng.randint(1, 2), str(seed.d("2025-10-01") + timedelta(days=rng.randint(0, days))),
                          rng.choice(["REPAYMENT", " repayment"]), 3, 1, rng.choice(["5.00", "5.00", "7.00"]), None) for i in range(n)]

    for trial, days in enumerate((2, 12, 60)):
        txns, entries = rows(90, 1, days), rows(70, 1000, days)
        t = seed.tables(spark, loan_transactions=txns + txns[:10])
        given = spark_frame(spark, entries, "manual_entries")
        got = jobs.match_entries(given, t["loan_transactions"], f"{scratch_dir}/{trial}")
        want = closest_pairs(entries, txns)
        assert rows_of(got) == want
        unmatched = spark.read.parquet(storage.current_snapshot(spark, f"{scratch_dir}/{trial}"))
        open_ids = {r[0] for r in want if r[1] is None}
        assert rows_of(unmatched) == rows_of(given.filter(given.txn_id.isin(*open_ids))) and (open_ids or days == 2)


def test_no_ledger_row_is_used_twice(spark, small_folder):
    got = runs.manual_entry_matching(spark, small_folder)
    assert got.count() == read_table(spark, small_folder, "manual_entries").count()
    used = got.filter("ledger_txn_id is not null").select("ledger_txn_id")
    assert used.count() == used.distinct().count() > 0
