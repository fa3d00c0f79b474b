"""Every job that has reference SQL returns exactly the rows that DuckDB
computes from the same tables (as multisets, doubles to 6 places)."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from lexspark.plans import jobs
from lexspark.plans.reference_sql import REFERENCE_SQL

from compare import norm, rows_of


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    for f in os.listdir(odd_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{odd_dir}/{f}'")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, odd_dir, name):
    got = collections.Counter(map(repr, rows_of(getattr(jobs, name)(spark, odd_dir))))
    want = collections.Counter(map(repr, [norm(r) for r in duck.execute(REFERENCE_SQL[name]).fetchall()]))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
