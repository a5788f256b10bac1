"""Realized returns, merged companies and the time that intermediaries hold money."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal as D

import pytest

from lendaudit.operators import returns, settlement
from lendaudit.plans import jobs, storage
from tests import seed
from tests.helpers import rows_of


def test_known_rates(spark):
    loans = [dict(seed.LOANS[0], loan_id=i, status=s, external_ref=None) for i, s in enumerate(["closed ", "CLOSED"] + ["CLOSED"] * 7 + ["ACTIVE"], 1)]
    move = lambda i, loan, day, kind, amount: seed._txn(i, loan, day, kind, 1, 2, amount, None)
    txns = [move(1, 1, "2024-03-01", "DISBURSEMENT", "1000.00"), move(2, 1, "2025-03-01", "REPAYMENT", "1120.00"),
            # A loss: half comes back after two years of 365 days.
            move(3, 2, "2023-01-01", "DISBURSEMENT", "1000.00"), move(4, 2, "2024-12-31", " repayment", "500.00"),
            # Two payments out and two back, worth the same at 21% a year.
            move(5, 3, "2021-01-01", "DISBURSEMENT", "100.00"), move(6, 3, "2022-01-01", "DISBURSEMENT", "100.00"),
            move(7, 3, "2023-01-01", "REPAYMENT", "121.00"), move(8, 3, "2023-01-01", "PENALTY", "146.41"),
            move(9, 4, "2023-01-01", "DISBURSEMENT", "100.00"), move(10, 5, "2023-01-01", "REPAYMENT", "100.00"),
            move(11, 6, "2023-01-01", "DISBURSEMENT", "100.00"), move(12, 6, "2023-01-01", "REPAYMENT", "200.00"),
            move(13, 7, "2023-01-01", "DISBURSEMENT", "100.00"), move(14, 7, "2023-01-02", "REPAYMENT", "-1.00"),
            move(15, 7, "2023-01-02", "REPAYMENT", "100.00"), move(16, 8, "2023-01-01", "DISBURSEMENT", "100.00"),
            move(17, 8, "2023-01-02", "REPAYMENT", "0.01"), move(18, 10, "2023-01-02", "REPAYMENT", "5.00")]
    t = seed.tables(spark, loans=loans, loan_transactions=txns + txns[:4])
    got = {r.loan_id: r for r in returns.loan_realized_return(t["loans"], t["loan_transactions"]).collect()}
    assert sorted(got) == list(range(1, 10))
    assert got[1].yearly_growth == pytest.approx(1.12, rel=1e-12)
    assert got[2].yearly_growth == pytest.approx(0.5 ** 0.5, rel=1e-12)
    back, first = 121.00 + 146.41, 730 / 365
    growth = got[3].yearly_growth
    assert 100 * growth ** first + 100 * growth == pytest.approx(back, rel=1e-12)
    assert [got[i].yearly_growth for i in (4, 5, 6, 7, 9)] == [None] * 5
    assert got[8].yearly_growth == pytest.approx(0, abs=1e-300)  # a ten-thousandth is left after one day
    assert (got[1].disbursed, got[1].received, got[9].received) == (D("1000.00"), D("1120.00"), D("0.00"))


def test_companies_of_one_name_are_merged(spark, scratch_dir):
    rows = [*seed.COMPANIES, {"company_id": 7, "name": " NORRVIK savings ", "role": "BORROWER"}, {"company_id": 8, "name": "norrvik savings", "role": "LENDER"},
            {"company_id": 9, "name": " ", "role": "LENDER"}, {"company_id": 10, "name": "", "role": "LENDER"}, {"company_id": 11, "name": "Quáyside Agents", "role": "LENDER"}]
    loans = [*seed.LOANS, dict(seed.LOANS[0], loan_id=9, lender_company_id=7, borrower_company_id=7, intermediary_company_id=99)]
    txns = [*seed.TRANSACTIONS, seed._txn(300, 9, "2025-10-01", "DISBURSEMENT", 7, 8, "1.00", None), seed._txn(301, 9, "2025-10-01", "PENALTY", 7, 7, "1.00", None)]
    t = seed.tables(spark, companies=rows, loans=loans, loan_transactions=txns + txns[-2:])
    got = jobs.merge_companies(t["companies"], t["loans"], t["loan_transactions"], scratch_dir)
    assert rows_of(got) == [(7, 1, 1, 2), (8, 1, 0, 1)]
    new = [spark.read.parquet(storage.current_snapshot(spark, f"{scratch_dir}/{n}")) for n in ("companies", "loans", "loan_transactions")]
    assert sorted(r.company_id for r in new[0].collect()) == [1, 2, 3, 9, 10, 11]
    merged = new[1].filter("loan_id = 9").first()
    assert (merged.lender_company_id, merged.borrower_company_id, merged.intermediary_company_id) == (1, 1, 99)
    assert new[2].count() == len(txns) + 2 and new[2].schema == t["loan_transactions"].schema
    assert jobs.merge_companies(*new, f"{scratch_dir}/again").count() == 0


def test_settlement_lag_equals_a_search_per_pass_through(spark):
    rng = random.Random(4)
    txns = [seed._txn(i, rng.randint(1, 3), str(seed.d("2025-10-01") + timedelta(days=rng.randint(0, 70))), rng.choice(["PASS_THROUGH", " repayment"]),
                      2, 3, rng.choice(["10.00", "25.50", "60.00"]), None) for i in range(60)]
    loans = [dict(seed.LOANS[0], loan_id=1), dict(seed.LOANS[0], loan_id=2), dict(seed.LOANS[0], loan_id=4)]
    t = seed.tables(spark, loans=loans, loan_transactions=txns + txns[:5])
    groups = {}
    for p in txns:
        if p["txn_type"] != "PASS_THROUGH" or p["loan_id"] == 3:
            continue
        own = [x for x in txns if x["loan_id"] == p["loan_id"]]
        repaid = [(x["txn_date"], x["amount"]) for x in own if x["txn_type"] != "PASS_THROUGH"]
        owed = sum(x["amount"] for x in own if x["txn_type"] == "PASS_THROUGH" and x["txn_date"] <= p["txn_date"])
        later = [p["txn_date"] + timedelta(days=n) for n in range(100)]
        first = next((d for d in later if any(x == d for x, _ in repaid)), None)
        back = next((d for d in later if sum(a for x, a in repaid if x <= d) >= owed), None)
        groups.setdefault(p["txn_date"].replace(day=1), []).append((p["amount"], *((d - p["txn_date"]).days if d else None for d in (first, back))))
    mean = lambda days: round(sum(days) / len(days), 9) if days else None
    want = []
    for month, held in groups.items():
        known = [[h[i] for h in held if h[i] is not None] for i in (1, 2)]
        want.append((3, month.isoformat(), len(held), str(sum(h[0] for h in held)), mean(known[0]), len(held) - len(known[0]),
                     mean(known[1]), len(held) - len(known[1])))
    assert rows_of(settlement.intermediary_settlement_lag(t["loans"], t["loan_transactions"])) == sorted(want, key=repr)
