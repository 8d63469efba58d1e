"""Data-quality reports and history merges against plain-Python versions over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from devpulse.operators.dedup import same_numbers
from devpulse.plans import jobs
from tests import brute_force as bf

FOLDERS = ["sf0.001", "odd"]


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    objects = pq.read_table(os.path.join(root, "landed_files.parquet")).to_pylist()
    patterns = [p["pattern"] for p in pq.read_table(os.path.join(root, "bot_patterns.parquet")).to_pylist()
                if p["pattern"] is not None]
    for o in objects:
        o["modification_time"] = naive(o["modification_time"])
    return root, bf.ingest(objects, patterns)


def content(ev):
    ok = not ev["fell_back"]
    pr = bf.pr_fields(ev) if ev["event_type"] == "PullRequestEvent" and ok else {}
    fork = bf.fork_id(ev) if ev["event_type"] == "ForkEvent" and ok else None
    return json.dumps(
        [ev["event_type"], ev["created_at"].isoformat(), ev["actor_login"], ev["actor_id"], ev["is_bot"],
         ev["repo_id"], ev["repo_name"], sorted(pr.items()), fork, ev["payload"]],
        sort_keys=True,
    )


def test_conflicting_duplicates(spark, case):
    root, want = case
    copies = collections.defaultdict(list)
    for ev in want["valid"]:
        copies[ev["event_id"]].append(content(ev))
    expected = {}
    for eid, texts in copies.items():
        if len(set(texts)) > 1:
            winner = want["events"][eid][0]
            expected[eid] = (len(texts), len(set(texts)), winner["path"], winner["line_no"])
    got = {r["event_id"]: (r["copies"], r["versions"], r["winner_path"], r["winner_line_no"])
           for r in jobs.conflicting_duplicates(spark, root).collect()}
    assert got == expected


def test_number_spelling_is_no_difference(spark):
    """Payloads made up for the test; each group holds spellings of one value."""
    groups = [
        ['{"a":1}', '{"a":1e0}', '{"a":1.0}', '{"a":10E-1}'],
        ['{"a":"1"}'], ['{"a":"1e0 \\" 1"}'], ['{"a":"1.0 \\" 1"}'],
        ['{"a":9007199254740993}'], ['{"a":9007199254740992}'],
        ['{"a":[0,true]}', '{"a":[-0.0,true]}'], ['{"a":1e300}', '{"a":10e299}'], ['{"a":1e-300}'],
        ['{"a":"' + "long \\\\ " * 20_000 + '"}'],
    ]
    rows = [(i, text) for i, group in enumerate(groups) for text in group]
    made = spark.createDataFrame(rows, "id int, json string").select("id", same_numbers(F.col("json")).alias("v"))
    assert made.distinct().count() == len(groups) == made.select("v").distinct().count()


def test_late_events(spark, case):
    root, want = case
    expected = {}
    for eid, (ev, _) in want["events"].items():
        created = naive(ev["created_at"])
        hour = created.replace(minute=0, second=0, microsecond=0)
        file_hour = naive(ev["file_hour"])
        if hour < file_hour:
            expected[eid] = (created, file_hour, int((file_hour - hour).total_seconds() // 3600))
    got = {r["event_id"]: (r["created_at"], r["file_hour"], r["hours_late"])
           for r in jobs.late_events(spark, root).collect()}
    assert got == expected


def test_ingest_metrics(spark, case):
    root, want = case
    per_file = {a[0]: [int(a[2] != "complete"), 0, 0, 0, 0, 0, 0] for a in want["audit"]}
    for path, _, stage, _, _ in want["rejects"]:
        per_file[path][1 if stage == "parse" else 2] += 1
    for ev in want["valid"]:
        row = per_file[ev["path"]]
        row[3] += 1
        row[4] += ev["event_type"] not in bf.KNOWN
        row[5] += ev["fell_back"]
        if ev["event_type"] == "PushEvent" and not ev["fell_back"]:
            row[6] += len(bf.commits(ev))
    expected = {p: tuple(v) for p, v in per_file.items()}
    expected[None] = tuple(sum(v[i] for v in per_file.values()) for i in range(7))
    cols = ("partial_gzip_files", "json_parse_errors", "validation_errors", "valid_events",
            "unknown_event_types", "normalization_errors", "commit_rows")
    got = {r["path"]: tuple(r[c] for c in cols) for r in jobs.ingest_metrics(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_stargazers_within_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = collections.defaultdict(set)
    for r in pq.read_table(os.path.join(root, "funnel_events.parquet")).to_pylist():
        if r["event_type"] == "WatchEvent":
            exact[r["repo_id"]].add(r["actor_login"])
    got = {r["repo_id"]: r["approx_stargazers"] for r in jobs.approx_distinct_stargazers(spark, root).collect()}
    assert set(got) == set(exact)
    for repo, people in exact.items():
        assert abs(got[repo] - len(people)) <= max(0.05 * len(people), 1)


def test_constraint_violations_on_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")

    def table(name):
        return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()

    def beyond_first(rows, key, where=lambda r: True):
        seen = collections.Counter(tuple(r[k] for k in key) for r in rows if where(r))
        return sum(n - 1 for n in seen.values())

    def nulls(rows, cols):
        return sum(any(r[c] is None for c in cols) for r in rows)

    ev, pc, ar, fe, pf = (table(n) for n in ("gh_events", "push_commits", "actor_repo_contributions",
                                              "funnel_events", "pipeline_files"))
    ids = {r["event_id"] for r in ev}
    expected = {
        ("gh_events", "key"): beyond_first(ev, ["event_id"]),
        ("gh_events", "not_null"): nulls(ev, ["event_id", "event_type", "created_at", "actor_login", "is_bot",
                                              "repo_id", "repo_name", "raw_payload"]),
        ("push_commits", "key"): beyond_first(pc, ["event_id", "sha"], lambda r: r["sha"] is not None),
        ("push_commits", "not_null"): nulls(pc, ["event_id", "repo_id", "repo_name", "pusher_login", "forced",
                                                 "pushed_at"]),
        ("push_commits", "event_ref"): sum(r["event_id"] not in ids for r in pc),
        ("actor_repo_contributions", "key"): beyond_first(ar, ["actor_login", "repo_id", "contribution_type"]),
        ("actor_repo_contributions", "not_null"): nulls(ar, list(ar[0].keys()) if ar else []),
        ("funnel_events", "key"): beyond_first(fe, ["actor_login", "repo_id", "event_type", "occurred_at"]),
        ("funnel_events", "not_null"): nulls(fe, [c for c in (fe[0].keys() if fe else []) if c != "pr_action"]),
        ("pipeline_files", "key"): beyond_first(pf, ["filename"]),
        ("pipeline_files", "not_null"): nulls(pf, list(pf[0].keys()) if pf else []),
    }
    got = {(r["table_name"], r["check_name"]): r["violations"] for r in jobs.constraint_violations(spark, root).collect()}
    assert got == expected


def test_merge_events_history(spark, small_dir, case):
    root, want = case
    stored = {r["event_id"]: tuple(r) for r in spark.read.parquet(os.path.join(root, "gh_events.parquet")).collect()}
    merged = jobs.merge_events_history(spark, root).collect()
    ids = [r["event_id"] for r in merged]
    assert len(ids) == len(set(ids)) and len(ids) >= len(stored)
    by_id = {r["event_id"]: tuple(r) for r in merged}
    assert all(by_id[eid] == row for eid, row in stored.items())
    window = [eid for eid, (ev, _) in want["events"].items()
              if dt.datetime(2024, 1, 15) <= naive(ev["file_hour"]) < dt.datetime(2024, 1, 21)]
    assert set(by_id) == set(stored) | set(window)


def test_late_file_backfill(spark, case):
    root, want = case
    stored = {r["event_id"] for r in pq.read_table(os.path.join(root, "gh_events.parquet")).to_pylist()}
    start, end = dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 21)
    in_scope = [a for a in want["audit"] if start <= naive(a[1]) < end]
    valid_by_file = collections.defaultdict(list)
    for ev in want["valid"]:
        valid_by_file[ev["path"]].append(ev["event_id"])
    seen, expected = set(stored), {}
    for path, hour, status, _, _ in in_scope:
        ids = set(valid_by_file[path])
        expected[path] = (naive(hour), status, len(valid_by_file[path]), len(ids - seen))
        seen |= ids
    got = {r["path"]: (r["file_hour"], r["status"], r["valid_events"], r["new_events"])
           for r in jobs.late_file_backfill(spark, root).collect()}
    assert got == expected


def _mark(done_hours):
    start = dt.datetime(2024, 1, 15)
    hours = [start + dt.timedelta(hours=i) for i in range(144)]
    mark = None
    for h in hours:
        if h not in done_hours:
            break
        mark = h
    nxt = hours[0] if mark is None else (mark + dt.timedelta(hours=1) if mark < hours[-1] else None)
    name = None if nxt is None else f"{nxt:%Y-%m-%d}-{nxt.hour}.json.gz"
    return mark, name


def test_high_water_mark_and_status(spark, case):
    root, want = case
    stored = pq.read_table(os.path.join(root, "pipeline_files.parquet")).to_pylist()
    done = {naive(r["sim_hour"]) for r in stored if r["status"] == "done"}
    done |= {naive(a[1]) for a in want["audit"] if a[2] == "complete"}
    mark, name = _mark(done)
    got = jobs.high_water_mark(spark, root).collect()
    assert [(r["mark"], r["next_file_name"]) for r in got] == [(mark, name)]

    counts = collections.Counter(ev["path"] for ev in want["valid"])
    done_files = [(o_mtime, p) for p, o_mtime in _arrivals(root) if any(a[0] == p and a[2] == "complete" for a in want["audit"])]
    last = max(done_files)[1] if done_files else None
    status = jobs.ingest_status(spark, root).first()
    assert (status["mark"], status["next_file_name"]) == (mark, name)
    assert status["files_ingested"] == len(done_files)
    assert status["last_file_event_count"] == (counts.get(last, 0) if last else None)
    assert status["valid_events"] == len(want["valid"])


def _arrivals(root):
    rows = pq.read_table(os.path.join(root, "landed_files.parquet"), columns=["path", "modification_time"]).to_pylist()
    return [(r["path"], naive(r["modification_time"])) for r in rows]
