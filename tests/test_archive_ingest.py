"""The Spark archive stages against the plain-Python rules, over whole small tables.

Both the regular small tables and the ``odd`` copy (nulls, repeated rows and keys) are read in
full; every stage's output is compared row for row with the brute-force version.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from devpulse.plans import jobs
from tests import brute_force as bf

FOLDERS = ["sf0.001", "odd"]


def naive(t):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def rows(df, *cols):
    return sorted(
        (tuple(naive(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in cols) for r in df.collect()),
        key=repr,
    )


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir, spark):
    root = os.path.join(data_dir, request.param)
    objects = pq.read_table(os.path.join(root, "landed_files.parquet")).to_pylist()
    patterns = [p["pattern"] for p in pq.read_table(os.path.join(root, "bot_patterns.parquet")).to_pylist()
                if p["pattern"] is not None]
    for o in objects:
        o["modification_time"] = naive(o["modification_time"])
    return root, bf.ingest(objects, patterns)


def test_audit_marks_every_archive_file(spark, case):
    root, want = case
    got = rows(jobs.archive_audit(spark, root), "path", "file_hour", "status", "compressed_bytes", "lines")
    assert got == sorted(((p, naive(h), s, n, k) for p, h, s, n, k in want["audit"]), key=repr)


def test_salvage_keeps_readable_lines_of_truncated_files(spark, case):
    root, want = case
    got = rows(jobs.archive_salvage(spark, root), "path", "line_no", "line")
    got = [(p, n, bytes(b)) for p, n, b in got]
    assert got == sorted(((p, n, bytes(b)) for p, _, n, b in want["lines"]), key=repr)


def test_scan_reads_only_complete_files(spark, case):
    root, want = case
    complete = {a[0] for a in want["audit"] if a[2] == "complete"}
    got = [(p, n, bytes(b)) for p, n, b in rows(jobs.archive_scan(spark, root), "path", "line_no", "line")]
    assert got == sorted(((p, n, bytes(b)) for p, _, n, b in want["lines"] if p in complete), key=repr)


def test_rejected_lines_keep_stage_and_bytes(spark, case):
    root, want = case
    got = [(p, n, s, bytes(b)) for p, n, s, b in rows(jobs.rejected_lines(spark, root), "path", "line_no", "stage", "line")]
    assert got == sorted(((p, n, s, bytes(b)) for p, n, s, _, b in want["rejects"]), key=repr)


def test_parse_reasons(spark, case):
    root, want = case
    got = [(p, n, r) for p, n, r in rows(jobs.parse_lines(spark, root), "path", "line_no", "reject_reason") if r]
    expected = sorted(((p, n, r) for p, n, s, r, _ in want["rejects"] if s == "parse"), key=repr)
    assert got == expected


def test_valid_envelopes(spark, case):
    root, want = case
    cols = ("path", "line_no", "event_id", "event_type", "created_at", "actor_login", "actor_id",
            "repo_id", "repo_name")
    df = jobs.validate_envelope(spark, root).where("reject_reason is null")
    got = rows(df, *cols)
    expected = sorted((tuple(naive(ev[c]) if c == "created_at" else ev[c] for c in cols) for ev in want["valid"]), key=repr)
    assert got == expected


def test_fallback_flags(spark, case):
    root, want = case
    got = rows(jobs.normalization_fallback(spark, root), "path", "line_no", "fell_back")
    assert got == sorted(((ev["path"], ev["line_no"], ev["fell_back"]) for ev in want["valid"]), key=repr)


def test_events_first_arrival_wins(spark, case):
    root, want = case
    pr_cols = ("pr_number", "pr_author_login", "pr_action", "pr_merged", "pr_language", "pr_base_repo_id")
    got = rows(jobs.dedup_events(spark, root), "event_id", "path", "line_no", "is_bot", *pr_cols)
    expected = sorted(
        (
            (eid, ev["path"], ev["line_no"], ev["is_bot"], *(pr.get(c) for c in pr_cols))
            for eid, (ev, pr) in want["events"].items()
        ),
        key=repr,
    )
    assert got == expected


def test_fork_ids(spark, case):
    root, want = case
    got = rows(jobs.fork_fields(spark, root), "path", "line_no", "fork_forkee_repo_id")
    expected = sorted(
        ((ev["path"], ev["line_no"], bf.fork_id(ev)) for ev in want["valid"]
         if ev["event_type"] == "ForkEvent"),
        key=repr,
    )
    assert got == expected


def test_commits_deduplicated(spark, case):
    root, want = case
    got = rows(jobs.dedup_commits(spark, root), "event_id", "sha", "commit_pos", "author_name", "author_email")
    expected = sorted(
        ((ev["event_id"], sha, pos, name, email) for ev, pos, sha, name, email in want["commits"].values()),
        key=repr,
    )
    assert got == expected


def test_contribution_edges_deduplicated(spark, case):
    root, want = case
    got = rows(jobs.dedup_contributions(spark, root), "actor_login", "repo_id", "contribution_type",
               "repo_name", "first_contributed")
    expected = sorted(
        ((login, rid, kind, ev["repo_name"], naive(ev["created_at"]))
         for (login, rid, kind), ev in want["edges"].items()),
        key=repr,
    )
    assert got == expected


def test_funnel_deduplicated(spark, case):
    root, want = case
    got = rows(jobs.dedup_funnel(spark, root), "actor_login", "repo_id", "event_type", "occurred_at",
               "repo_name", "pr_action")
    expected = sorted(
        ((login, rid, typ, naive(at), ev["repo_name"], action)
         for (login, rid, typ, at), (ev, action) in want["funnel"].items()),
        key=repr,
    )
    assert got == expected


def test_ledger_counts_valid_events(spark, case):
    root, want = case
    status = {"complete": "done", "truncated": "partial", "corrupt": "failed"}
    got = sorted((r["filename"], r["event_count"], r["status"]) for r in jobs.file_ledger(spark, root).collect())
    counts = {}
    for ev in want["valid"]:
        counts[ev["path"]] = counts.get(ev["path"], 0) + 1
    assert got == sorted((p, counts.get(p, 0), status[s]) for p, _, s, *_ in want["audit"])


def test_raw_payload_round_trips(spark, case):
    root, want = case
    got = {r["event_id"]: json.loads(r["raw_payload"]) for r in jobs.dedup_events(spark, root).collect()}
    assert got == {eid: ev["payload"] for eid, (ev, _) in want["events"].items()}
