"""Every query with expected-result SQL returns exactly what its SQL returns in DuckDB,
on the sf0.01 tables and on the small table copy with nulls and repeats."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tabml.plans import incident_runs, pair_runs, pixel_runs, storage_runs
from tabml.plans.expected import expected_sql
from tests.helpers import as_bag

RUNNER_MODULES = (incident_runs, pair_runs, pixel_runs, storage_runs)
# Queries whose runner has another name than the query.
RENAMED = {"sink_parquet": pixel_runs.sink_parquet_vectors}

SQL = expected_sql()


def runner(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in RUNNER_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def cons(data_root):
    return {sub: duck(f"{data_root}/{sub}") for sub in ("sf0.01", "odd")}


def test_every_sql_has_a_runner():
    for name in SQL:
        assert callable(runner(name))


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, cons, sub, name):
    df = runner(name)(spark, f"{data_root}/{sub}")
    rel = cons[sub].sql(SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert as_bag(df.collect()) == as_bag(rel.fetchall())
