"""Every query with reference SQL gives the same rows as that SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from lendaudit.plans import queries, runs, scoring
from lendaudit.plans.oracles import ORACLE_SQL
from tests.conftest import data_root
from tests.helpers import duckdb_rows, rows_of


def query_function(name: str):
    for module in (queries, runs, scoring):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name):
    # The smallest scale first; where it yields no rows, the next scale too,
    # since a match on no rows proves nothing.
    for scale in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root(), scale)
        got = rows_of(query_function(name)(spark, folder))
        want = duckdb_rows(folder, ORACLE_SQL[name])
        assert got == want
        if want:
            return
    pytest.fail("no rows at any scale")


def test_every_reference_statement_has_a_query():
    for name in ORACLE_SQL:
        assert query_function(name)
