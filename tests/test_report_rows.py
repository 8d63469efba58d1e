"""Rows of reports that only plain Python can confirm: payload fields, unknown types, renamed repos, times."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from devpulse.functions.json import event_time
from devpulse.plans import analytics, jobs
from devpulse.schemas import KNOWN_EVENT_TYPES
from devpulse.sources.lake import COMMITS, EVENTS, TABLE_SCHEMAS, read_table
from tests import brute_force as bf

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
PATHS = {
    "schema_rev": ["schema_rev"], "pull_request.head.ref": ["pull_request", "head", "ref"], "commits[0].sha": ["commits", 0, "sha"],
    "commits[1]": ["commits", 1], "action": ["action"], "Action": ["Action"],
}


def look_up(value, steps):
    """The value below a payload in a list, or an empty list if there is none."""
    for step in steps:
        if isinstance(value, dict) and isinstance(step, str) and step in value:
            value = value[step]
        elif isinstance(value, list) and isinstance(step, int) and step < len(value):
            value = value[step]
        else:
            return []
    return [value]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_fields(spark, data_dir, folder):
    root, want = os.path.join(data_dir, folder), []
    for r in read_table(spark, root, EVENTS).select("event_id", "raw_payload").collect():
        try:
            payload = json.loads(r.raw_payload or "")
        except ValueError:
            continue
        want += [(r.event_id, path, json.dumps(v), KINDS[type(v)]) for path, steps in PATHS.items() for v in look_up(payload, steps)]
    found = jobs.payload_fields(spark, root, list(PATHS)).collect()
    again = [(r.event_id, r.path, json.dumps(json.loads(r.value_json)), r.value_kind) for r in found]
    order = lambda rows: sorted(((a, b, json.dumps(json.loads(c), sort_keys=True), d) for a, b, c, d in rows), key=repr)
    assert order(again) == order(want) and want


def test_unknown_events(spark, small_dir):
    objects = pq.read_table(os.path.join(small_dir, "landed_files.parquet")).to_pylist()
    for o in objects:
        o["modification_time"] = o["modification_time"].replace(tzinfo=None)
    want = {
        (ev["path"], ev["line_no"]): (ev["event_id"], ev["event_type"], ev["actor_login"], ev["repo_id"], ev["repo_name"], ev["payload"])
        for ev in bf.ingest(objects, [])["valid"] if ev["event_type"] not in KNOWN_EVENT_TYPES
    }
    found = {
        (r.path, r.line_no): (r.event_id, r.event_type, r.actor_login, r.repo_id, r.repo_name, json.loads(r.payload_json))
        for r in jobs.unknown_events(spark, small_dir).collect()
    }
    assert found == want and want


def test_a_renamed_repo_counts_twice(spark):
    """Repo 1 is among the busiest under two names, repo 2 under one; each has three plain commits."""
    at = dt.datetime(2024, 1, 15)
    pulls = [(1, "old/name"), (1, "new/name"), (2, "b/b")]
    events = spark.createDataFrame(
        [(str(i), "PullRequestEvent", at, "x", 1, False, *repo, *[None] * 7, "{}") for i, repo in enumerate(pulls)], TABLE_SCHEMAS[EVENTS])
    pushed = [(repo, forced) for repo in (1, 2) for forced in (False, False, False, True)]
    commits = spark.createDataFrame(
        [(str(i), repo, "r", "p", "Ann", None, f"s{i}", forced, at, 0) for i, (repo, forced) in enumerate(pushed)], TABLE_SCHEMAS[COMMITS])
    found = {r.repo_id: r.commit_count for r in analytics.top_commit_authors(events, commits).collect()}
    assert found == {1: 6, 2: 3}


def test_times_end_where_the_text_ends(spark):
    texts = ["2024-01-15T03:04:05Z", "2024-01-15T03:04:05Z\n", "2024-01-15\n", "2024-01-15", "2024-02-30"]
    rows = spark.createDataFrame([(json.dumps(t),) for t in texts], "t string")
    found = [r[0] for r in rows.select(event_time(F.parse_json("t"))).collect()]
    assert found == [dt.datetime(2024, 1, 15, 3, 4, 5), None, None, dt.datetime(2024, 1, 15), None]
