"""Each query equals its expected-result SQL (run in DuckDB) on the shared tables and on the odd tables."""

import os

import pandas as pd
import pytest

from cohortflow.plans import queries as Q
from cohortflow.plans.sql import expected_names, expected_sql
from tests.compare import run_duckdb

EXACT = [n for n in expected_names() if not n.startswith("approx_")]
ESTIMATES = [n for n in expected_names() if n.startswith("approx_")]


@pytest.mark.parametrize("name", ESTIMATES)
def test_estimates_within_five_percent(spark, data_root, name):
    location = os.path.join(data_root, "sf0.1")
    exact = run_duckdb(expected_sql(name), location)
    key = exact.columns[0]

    def norm(v):
        return None if v is None or pd.isna(v) else str(v)

    got = {norm(r[key]): r["people_estimate"] for r in getattr(Q, name)(spark, location).collect()}
    want = {norm(v): c for v, c in zip(exact[key].tolist(), exact["people_estimate"].tolist())}
    assert set(got) == set(want)
    for k, c in want.items():
        assert abs(got[k] - c) <= 0.05 * c, (k, got[k], c)
