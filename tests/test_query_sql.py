"""Stored-table queries against their SQL statements, run in DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from devpulse.plans import jobs
from devpulse.plans.sql import query_sql

TABLES = ("gh_events", "push_commits", "actor_repo_contributions", "funnel_events", "pipeline_files")
FOLDERS = ("sf0.01", "odd")
SQL = query_sql()


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def order(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql(spark, folder, name):
    root, con = folder
    df = getattr(jobs, name)(spark, root)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=order)
    want = sorted((tuple(norm(x) for x in r) for r in con.execute(SQL[name]).fetchall()), key=order)
    assert got == want
