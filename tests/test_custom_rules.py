"""User event rules: added columns and edges follow the same first-arrival rules as built-in ones,
and the last rule given for a type wins."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from devpulse.functions.json import as_string, vget
from devpulse.operators.normalize import EventRule, resolve_rules
from devpulse.plans import jobs
from devpulse.plans.ingest import ingest_files
from devpulse.sources import lake as lk
from devpulse.sources.lake import Lake
from tests import brute_force as bf


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_issue_author_edges(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    objects = pq.read_table(os.path.join(root, "landed_files.parquet")).to_pylist()
    for o in objects:
        o["modification_time"] = o["modification_time"].replace(tzinfo=None)
    want = bf.ingest(objects, [])
    expected = {}
    for ev in want["valid"]:
        if ev["event_type"] in ("IssuesEvent", "IssueCommentEvent") and ev["actor_login"]:
            expected.setdefault((ev["actor_login"], ev["repo_id"]), ev["created_at"].replace(tzinfo=None))
    got = {
        (r["actor_login"], r["repo_id"]): r["first_contributed"]
        for r in jobs.custom_rule_edges(spark, root).where("contribution_type = 'issue_author'").collect()
    }
    assert got == expected
    builtin = jobs.dedup_contributions(spark, root).where("contribution_type != 'issue_author'")
    with_rules = jobs.custom_rule_edges(spark, root).where("contribution_type != 'issue_author'")
    assert sorted(map(tuple, builtin.collect())) == sorted(map(tuple, with_rules.collect()))


def test_issue_action_column(spark, small_dir):
    objects = pq.read_table(os.path.join(small_dir, "landed_files.parquet")).to_pylist()
    for o in objects:
        o["modification_time"] = o["modification_time"].replace(tzinfo=None)
    expected = {
        (ev["path"], ev["line_no"]): (
            ev["payload"].get("action") if isinstance(ev["payload"].get("action"), str) else None
        )
        if ev["event_type"] == "IssuesEvent" else None
        for ev in bf.ingest(objects, [])["valid"]
    }
    got = {(r["path"], r["line_no"]): r["issue_action"] for r in jobs.custom_event_rules(spark, small_dir).collect()}
    assert got == expected
    assert any(v is not None for v in got.values())


def test_last_rule_for_a_type_wins(spark):
    first = EventRule("IssuesEvent", columns={"a": F.lit(1)})
    last = EventRule("IssuesEvent", columns={"b": as_string(vget(F.col("payload"), "$.action"))})
    assert resolve_rules([first, last])["IssuesEvent"] is last


def test_added_columns_are_stored(spark, small_dir, scratch):
    got = {r.event_id: tuple(r)[1:] for r in jobs.custom_rule_columns(spark, small_dir, lake_root=scratch).collect()}
    objects = pq.read_table(os.path.join(small_dir, "landed_files.parquet")).to_pylist()
    for o in objects:
        o["modification_time"] = o["modification_time"].replace(tzinfo=None)

    def field(value, *keys):
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        return value

    def text(value):
        return value if isinstance(value, str) else None

    want = {}
    for ev in bf.ingest(objects, [])["valid"]:
        if "2024-01-21" in ev["path"]:  # after the window
            continue
        payload, kind = ev["payload"], ev["event_type"]
        number = field(payload, "issue", "number")
        want.setdefault(ev["event_id"], (
            kind,
            text(field(payload, "action")) if kind == "IssuesEvent" else None,
            number if kind == "IssuesEvent" and type(number) is int else None,
            text(field(payload, "release", "tag_name")) if kind == "ReleaseEvent" else None,
        ))
    assert got == want and any(v[2] for v in want.values())


def test_columns_grow_over_time(spark, small_dir, scratch):
    """Early files have no rule, later ones have one; then the lake is compacted and read again."""
    landed, lake = jobs.landed(spark, small_dir), Lake(spark, scratch, small_dir)
    hours = F.regexp_extract("path", r"-(\d+)\.json", 1).try_cast("int")
    ingest_files(lake, landed.where(hours < 12), [])
    early = {r.event_id for r in lake.table(lk.EVENTS).collect()}
    assert "issue_action" not in lake.table(lk.EVENTS).columns
    ingest_files(lake, landed.where(hours < 18), [], rules=jobs.project_rules())
    wrong = EventRule("IssuesEvent", columns={"issue_number": F.lit("seven")})
    with pytest.raises(ValueError, match="issue_number"):
        ingest_files(lake, landed, [], rules=[wrong])
    more = EventRule("WatchEvent", columns={"watched": F.lit(True)})
    ingest_files(lake, landed, [], rules=[more])
    for _ in range(2):
        events = lake.table(lk.EVENTS)
        assert events.columns[-4:] == ["issue_action", "issue_number", "release_tag", "watched"]
        known = events.where("coalesce(issue_action, release_tag, string(watched)) is not null")
        assert known.count() > 0 and not early & {r.event_id for r in known.collect()}
        lake.compact()
