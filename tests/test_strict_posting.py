"""Batches are posted whole or not at all, in order, against a loop that posts one after another."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lendaudit.operators.postings import BadPosting
from lendaudit.plans import jobs
from lendaudit.sources import read_table
from tests import seed
from tests.helpers import rows_of, spark_frame

RUN = "2026-07-15 00:00:00"


def posting(seq, batch, ref=None, amount="10.00", **other):
    return {"seq": seq, "batch_id": batch, "received_at": seed.TS, "loan_id": 1, "txn_date": seed.d("2026-07-01"),
            "txn_type": "REPAYMENT", "from_company_id": 3, "to_company_id": 1, "amount": D(amount), "external_ref": ref,
            "notes": None, **other}


def load(spark, rows, root):
    t = seed.tables(spark)
    feed = spark_frame(spark, rows, "postings")
    return jobs.strict_load(spark, feed, t["loans"], t["companies"], t["loan_transactions"], root, RUN)


def one_after_another(rows):
    """The outcomes by posting each batch in turn; amounts of 0 or less are the only other fault."""
    posted = {(r["loan_id"], r["txn_type"], r["external_ref"].lower()) for r in seed.TRANSACTIONS if r["external_ref"]}
    batches = {}
    for r in sorted({r["seq"]: r for r in rows}.values(), key=lambda r: r["seq"]):
        batches.setdefault(r["batch_id"], []).append(r)
    out = []
    for name, batch in sorted(batches.items(), key=lambda b: b[1][0]["seq"]):
        held, bad = set(), None
        for r in batch:
            key = r["external_ref"] and (1, "REPAYMENT", r["external_ref"].lower())
            reason = "Amount must be > 0" if r["amount"] <= 0 else "Duplicate external_ref" if key in posted | held else None
            if r["amount"] > 0 and key:
                held.add(key)
            if reason and not bad:
                bad = (r["seq"], reason)
        if not bad:
            posted |= held
        out.append((name, "REFUSED" if bad else "POSTED", 0 if bad else len(batch), *(bad or (None, None))))
    return sorted(out, key=repr)


def test_a_refused_batch_frees_its_references(spark, scratch_dir):
    rows = [posting(1, "a", "X"), posting(2, "a", "Y", "0.00"), posting(3, "b", "x"), posting(4, "b", "Z"), posting(5, "c", "z"),
            posting(6, "d", "BACK 1A"), posting(7, "e"), posting(7, "e"), posting(8, "f", "Q"), posting(9, "f", "q"), posting(0, "E")]
    assert rows_of(load(spark, rows, scratch_dir)) == sorted([
        ("a", "REFUSED", 0, 2, "Amount must be > 0"), ("b", "POSTED", 2, None, None),
        ("c", "REFUSED", 0, 5, "Duplicate external_ref"), ("d", "REFUSED", 0, 6, "Duplicate external_ref"),
        ("e", "POSTED", 1, None, None), ("f", "REFUSED", 0, 9, "Duplicate external_ref"), ("E", "POSTED", 1, None, None)], key=repr)
    ledger = jobs.ledger_table(spark, seed.tables(spark)["loan_transactions"], scratch_dir)
    added = ledger.filter(F.col("txn_id") > 114).orderBy("txn_id").collect()
    assert [r.external_ref for r in added] == [None, "x", "Z", None]
    assert [r.txn_id for r in added] == [115, 116, 117, 118]


def test_chains_of_batches_equal_posting_one_after_another(spark, scratch_dir):
    rng = random.Random(11)
    for trial in range(2):
        refs = [f"ref {i}" for i in range(40)]
        rows = [posting(seq, rng.choice(["", *map(str, range(30))]), rng.choice([None, *refs]), rng.choice(["5.00"] * 60 + ["-1.00"]))
                for seq in rng.sample(range(1000), 90)]
        # A chain: each batch repeats a reference of the one before, so every second one is refused.
        rows += [posting(2000 + 2 * i + k, f"chain {i}", f"link {i + k}") for i in range(5) for k in (0, 1)]
        assert rows_of(load(spark, rows, f"{scratch_dir}/{trial}")) == one_after_another(rows)


def test_a_second_load_changes_nothing(spark, small_folder, scratch_dir):
    feed, loans, companies, ledger = (read_table(spark, small_folder, n) for n in
                                      ["postings", "loans", "companies", "loan_transactions"])
    first = rows_of(jobs.strict_load(spark, feed, loans, companies, ledger, scratch_dir, RUN))
    size = jobs.ledger_table(spark, ledger, scratch_dir).count()
    assert size - ledger.count() == sum(r[2] for r in first)
    assert rows_of(jobs.strict_load(spark, feed, loans, companies, ledger, scratch_dir, RUN)) == first
    assert jobs.ledger_table(spark, ledger, scratch_dir).count() == size


def test_a_bad_batch_on_its_own_fails_with_the_reason(spark, scratch_dir):
    t = seed.tables(spark)

    def post(rows):
        jobs.post_one_batch(spark, spark_frame(spark, rows, "postings"), t["loans"], t["companies"], t["loan_transactions"],
                            scratch_dir, RUN)

    with pytest.raises(BadPosting, match="batch a, posting 2: Invalid loan_id"):
        post([posting(1, "a"), posting(2, "a", loan_id=99)])
    assert jobs.posting_log(spark, scratch_dir) is None
    post([posting(1, "a")])
    assert jobs.posting_log(spark, scratch_dir).count() == 1


def test_no_postings(spark, scratch_dir):
    assert load(spark, [], scratch_dir).count() == 0
