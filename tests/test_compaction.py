"""Rewritten tables: the same rows, little to read for a lookup, and nothing lost by a stop."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from devpulse.plans import jobs
from devpulse.plans.ingest import ingest_files
from devpulse.sources import lake as lk
from devpulse.sources.clustered import CLUSTERINGS, ClusteredTables
from devpulse.sources.lake import Lake, read_table


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_and_days_are_kept(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    days = {(r.table_name, r.day): tuple(r)[2:] for r in jobs.compact_lake(spark, root, scratch).collect()}
    tables, want = ClusteredTables(spark, scratch), {}
    for name, by in CLUSTERINGS.items():
        stored = read_table(spark, root, name)
        assert rows(tables.table(name).drop("day")) == rows(stored)
        for r in stored.select(by.time, by.repo, by.person).collect():
            want.setdefault((name, r[0].date() if r[0] else None), []).append(r)
    assert days == {
        key: (len(found), len({r[1] for r in found} - {None}), len({r[2] for r in found} - {None}),
              min((r[0] for r in found if r[0]), default=None), max((r[0] for r in found if r[0]), default=None))
        for key, found in want.items()
    }


def test_a_stop_leaves_the_old_version(spark, small_dir, scratch):
    tables = ClusteredTables(spark, scratch)
    edges = read_table(spark, small_dir, lk.CONTRIBUTIONS)
    assert tables.current() is None
    first = tables.rewrite({lk.CONTRIBUTIONS: edges})
    broken = edges.withColumn("repo_name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        tables.rewrite({lk.CONTRIBUTIONS: broken})
    assert tables.current() == first and rows(tables.table(lk.CONTRIBUTIONS).drop("day")) == rows(edges)
    assert tables.rewrite({lk.CONTRIBUTIONS: edges.limit(0)}) == tables.current() > first
    assert tables.table(lk.CONTRIBUTIONS).count() == 0


def test_lookups_read_little(spark, scratch):
    """2 days with 40,000 rows each, in 8 files; a repo's rows lie in one or two of them."""
    start = dt.datetime(2024, 1, 15)
    made = spark.range(80_000).select(
        F.concat(F.lit("p"), F.col("id") % 997).alias("actor_login"), (F.col("id") % 101).alias("repo_id"),
        (F.lit(start) + F.make_dt_interval((F.col("id") % 2).cast("int"))).alias("first_contributed"),
    )
    tables = ClusteredTables(spark, scratch)
    tables.rewrite({lk.CONTRIBUTIONS: made}, rows_per_file=10_000)
    table = tables.table(lk.CONTRIBUTIONS)
    assert 8 <= len(table.inputFiles()) <= 10
    one_day = table.where("day = '2024-01-15'")
    assert all("day=2024-01-15" in r[0] for r in one_day.select(F.input_file_name()).distinct().collect())
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    files = one_day.where("repo_id = 7").select(F.input_file_name()).distinct().count()
    assert files <= 2 and one_day.where("repo_id = 7").count() == made.where("repo_id = 7 and id % 2 = 0").count()


def test_compacted_lake_goes_on(spark, small_dir, scratch):
    landed, patterns = jobs.landed(spark, small_dir), jobs.bot_patterns(spark, small_dir)
    middle = landed.select(F.percentile_approx("modification_time", 0.5)).first()[0]
    plain, compacted = (Lake(spark, os.path.join(scratch, name), small_dir) for name in ("plain", "compacted"))
    for lake in (plain, compacted):
        ingest_files(lake, landed.where(F.col("modification_time") <= F.lit(middle)), patterns)
    before = {name: rows(compacted.table(name)) for name in CLUSTERINGS}
    compacted.compact()
    assert {name: rows(compacted.table(name)) for name in CLUSTERINGS} == before
    ingest_files(plain, landed, patterns)
    ingest_files(compacted, landed, patterns)
    for name in CLUSTERINGS:
        assert rows(compacted.table(name)) == rows(plain.table(name))
    day = plain.table(lk.EVENTS).where("to_date(created_at) = '2024-01-17'")
    assert rows(compacted.on_days(lk.EVENTS, "2024-01-17", "2024-01-17")) == rows(day) == rows(plain.on_days(lk.EVENTS, "2024-01-17", "2024-01-17"))
