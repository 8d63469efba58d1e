"""Status from stored counts, and tables derived again from stored payloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from devpulse.plans import jobs
from devpulse.plans.rederive import rederive_history
from devpulse.sources import lake as lk
from devpulse.sources.lake import Lake, read_table
from devpulse.streaming.ingest import landed_table_stream, stream_ingest


def test_status_equals_a_full_count(spark, small_dir, scratch):
    status = jobs.lake_status(spark, small_dir)
    found = status.first()
    assert not any("landed_files" in file for file in status.inputFiles())
    inside = lambda df, hour: df.where(F.col(hour) < "2024-01-21")
    ledger = inside(jobs.file_ledger(spark, small_dir), "sim_hour")
    stored = read_table(spark, small_dir, lk.LEDGER)
    done = {r.filename for part in (ledger, stored) for r in part.where("status = 'done'").collect()}
    assert found.files_ingested == len(done)
    landing = {r.path: r.modification_time for r in jobs.landed(spark, small_dir).select("path", "modification_time").collect()}
    last = max(ledger.where("status = 'done'").collect(), key=lambda r: (landing[r.filename], r.sim_hour, r.filename))
    assert found.last_file_event_count == last.event_count
    paths = [r.filename for r in ledger.collect()]
    metrics = jobs.ingest_metrics(spark, small_dir).where(F.col("path").isin(paths)).collect()
    for name in metrics[0].asDict():
        assert name == "path" or found[name] == sum(r[name] for r in metrics)
    mark = jobs.high_water_mark(spark, small_dir).first()
    assert (found.mark, found.next_file_name) == tuple(mark)
    known = {r[0] for r in read_table(spark, small_dir, lk.EVENTS).select("event_id").collect()}
    new = {r.event_id for r in jobs.ingest_archive_batch(spark, small_dir).select("event_id").collect()} - known
    assert found.inserted_events == len(new)

    lake = Lake(spark, f"{scratch}/lake", small_dir)
    stream = landed_table_stream(spark, f"{small_dir}/landed_files.parque[t]")
    stream_ingest(stream, lake, jobs.bot_patterns(spark, small_dir), f"{scratch}/checkpoint").awaitTermination()
    assert jobs.lake_status(spark, small_dir, lake=lake).first() == found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_second_run_finds_no_change(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    first = {(r.table_name, r.outcome): r["keys"] for r in jobs.rederive_history(spark, root, f"{scratch}/first").collect()}
    assert len(first) == 11
    assert first[lk.EVENTS, "same"] + first[lk.EVENTS, "changed"] == read_table(spark, root, lk.EVENTS).count()
    for name, key in ((lk.COMMITS, ["event_id", "sha"]), (lk.FUNNEL, ["actor_login", "repo_id", "event_type", "occurred_at"])):
        stored = read_table(spark, root, name).select(key).dropna().distinct().count()
        assert first[name, "both"] + first[name, "stored_only"] == stored
    patterns = jobs.bot_patterns(spark, root)
    again = jobs.rederive_history(spark, f"{scratch}/first", f"{scratch}/second", patterns).collect()
    assert all(r["keys"] == 0 for r in again if r.outcome not in ("same", "both"))


def test_changes_are_found(spark, scratch):
    """Made-up events: one as stored, a new bot pattern, a payload that names another author, and no JSON."""
    at = dt.datetime(2024, 1, 15, 3)
    pull = '{"action": "opened", "pull_request": {"number": 5, "user": {"login": "ann"}}}'
    rows = [
        ("1", "PullRequestEvent", at, "ann", 1, False, 9, "a/b", 5, "ann", "opened", None, None, None, None, pull),
        ("2", "WatchEvent", at, "helper-x", 2, False, 9, "a/b", None, None, None, None, None, None, None, "{}"),
        ("3", "PullRequestEvent", at, "bob", 3, False, 9, "a/b", 5, "bob", "opened", None, None, None, None, pull),
        ("4", "PushEvent", at, "bob", 3, False, 9, "a/b", None, None, None, None, None, None, None, "[1"),
    ]
    empty = {name: spark.createDataFrame([], lk.TABLE_SCHEMAS[name]) for name in (lk.COMMITS, lk.FUNNEL)}
    edges = spark.createDataFrame([("ann", 9, "pr_author", "a/b", at), ("eve", 9, "pr_author", "a/b", at)], lk.TABLE_SCHEMAS[lk.CONTRIBUTIONS])
    tables = {lk.EVENTS: spark.createDataFrame(rows, lk.TABLE_SCHEMAS[lk.EVENTS]), lk.CONTRIBUTIONS: edges, **empty}
    found = {(r.table_name, r.outcome): r["keys"] for r in rederive_history(tables, f"{scratch}/out", ["helper"]).collect()}
    assert (found[lk.EVENTS, "same"], found[lk.EVENTS, "changed"]) == (2, 2)
    assert [found[lk.CONTRIBUTIONS, o] for o in ("both", "derived_only", "stored_only")] == [1, 1, 1]
    assert [found[lk.FUNNEL, o] for o in ("both", "derived_only", "stored_only")] == [0, 3, 0]
