"""Random envelopes through the Spark stages against the plain-Python rules (Hypothesis).

All events are made up by the generator; each example is one archive file of many lines, so
one Spark run checks a few hundred envelopes.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from devpulse.plans.stages import ArchiveStages
from devpulse.streaming.ingest import LANDED_SCHEMA
from tests import brute_force as bf

scalars = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.sampled_from([0.0, 1.5, 7.0]),
                    st.sampled_from(["", "x", "12", "-1", "3.0"]))
ids = st.one_of(st.integers(0, 10**12), st.sampled_from([4.0, 4.5, "42", "0042", "-3", "4e2", True, None, "", 2**40]))
times = st.one_of(
    st.sampled_from([
        "2024-01-15T10:00:00Z", "2024-01-15T10:00:00.123456Z", "2024-01-15 10:00:00", "2024-01-15",
        "2024-01-15T10:00", "2024-01-15T10:00:00+02:00", "2024-01-15T10:00:00-0530", "2024-01-15t10:00:00z",
        "2024-02-30T00:00:00Z", "2024-01-15T25:00:00Z", "15/01/2024", "", "2024-1-5",
        1705312800, 1705312800123, 1705312800.5, -1, True, None,
    ]),
    st.integers(0, 4 * 10**9),
)
names = st.one_of(st.sampled_from(["acme/tool", "a", "", "org/repo-2"]), st.integers(), st.none())
logins = st.one_of(st.sampled_from(["dev1", "Dev1", "renovate-x", "jo-botha", "robot", "", "a[bot]"]),
                   st.none(), st.integers())
payload_objects = st.fixed_dictionaries({}, optional={
        "action": st.sampled_from(["opened", "closed", "labeled", 3]),
        "pull_request": st.one_of(st.just("x"), st.just({}), st.just([1]), st.just(0), st.fixed_dictionaries(
            {}, optional={"number": st.one_of(st.integers(-3, 2**33), st.just(2.0), st.just("5")),
                          "merged": scalars, "user": st.one_of(st.just({"login": "auth"}), scalars),
                          "base": st.one_of(st.just("x"), st.just({}), st.fixed_dictionaries(
                              {}, optional={"repo": st.one_of(st.just("x"), st.just({}), st.fixed_dictionaries(
                                  {}, optional={"id": st.one_of(st.integers(0, 9), st.just("7")),
                                                "language": st.sampled_from(["Go", "", None, 5])}))}))})),
        "commits": st.one_of(st.just(3), st.just(0), st.just(True), st.just("c"), st.lists(st.one_of(
            st.just("x"), st.fixed_dictionaries({}, optional={
                "sha": st.sampled_from(["s1", "s2", None, 7]),
                "author": st.one_of(st.just("x"), st.just({}), st.just({"name": "N", "email": "e@x"}), st.just(0)),
            })), max_size=3)),
        "forced": scalars,
        "forkee": st.one_of(st.just({"id": 9}), st.just({"id": "9"}), st.just("x"), st.just({})),
})
# Mostly objects, so most events reach normalisation; sometimes a payload that is not one.
payloads = st.one_of(payload_objects, payload_objects, payload_objects,
                     st.sampled_from([None, [], "x", {}]))


WIDE = {
    "id": st.one_of(st.text("abc123", min_size=1, max_size=4), st.integers(), st.none()),
    "type": st.one_of(st.sampled_from(sorted(bf.KNOWN) + ["SponsorshipEvent", ""]), st.integers()),
    "created_at": times,
    "repo": scalars,
    "repo.id": ids,
    "repo.name": names,
    "repo.url": scalars,
    "actor": scalars,
    "actor.login": logins,
    "actor.id": ids,
    "actor.display_login": scalars,
    "actor.url": scalars,
    "payload": payloads,
}


@st.composite
def envelope(draw):
    """A valid event with zero to two fields replaced by odd values or removed."""
    body = {
        "id": draw(st.text("abc123", min_size=1, max_size=3)),
        "type": draw(st.sampled_from(sorted(bf.KNOWN) + ["SponsorshipEvent"] + ["PullRequestEvent", "PushEvent"] * 4
                                     + ["ForkEvent"] * 2)),
        "created_at": draw(st.sampled_from(["2024-01-15T10:00:00Z", "2024-01-15 09:59:59", 1705312800])),
        "repo": {"id": draw(st.integers(1, 30)), "name": draw(st.sampled_from(["acme/tool", "org/repo-2"]))},
        "actor": {"id": draw(st.integers(1, 30)), "login": draw(st.sampled_from(["dev1", "Dev1", "jo-botha", "robot", "a[bot]"]))},
        "payload": draw(payloads),
    }
    for _ in range(draw(st.integers(0, 2))):
        field = draw(st.sampled_from(sorted(WIDE)))
        remove = draw(st.booleans()) and draw(st.booleans())
        outer, _, inner = field.partition(".")
        target = body if not inner else body.get(outer)
        if not isinstance(target, dict):
            continue
        name = inner or outer
        if remove:
            target.pop(name, None)
        else:
            target[name] = draw(WIDE[field])
    return json.dumps(body).encode()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                 HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.data_too_large])
@given(lines=st.lists(envelope(), min_size=50, max_size=150))
def test_random_envelopes_match_rules(spark, lines):
    content = gzip.compress(b"\n".join(lines) + b"\n", mtime=0)
    path = "fuzz/2024-01-15-3.json.gz"
    when = dt.datetime(2024, 1, 15, 4)
    patterns = ["[bot]", "-bot"]
    landed = spark.createDataFrame([(path, when, len(content), content)], LANDED_SCHEMA)
    stages = ArchiveStages(landed, patterns).materialize()
    want = bf.ingest([{"path": path, "modification_time": when, "content": content}], patterns)

    cols = ("line_no", "event_id", "event_type", "created_at", "actor_login", "actor_id", "repo_id", "repo_name")
    got = sorted((tuple(r[c] for c in cols) + (r["fell_back"],) for r in stages.flagged.where("reject_stage is null").collect()),
                 key=repr)
    expected = sorted((
        tuple(e[c].replace(tzinfo=None) if c == "created_at" else e[c] for c in cols) + (e["fell_back"],)
        for e in want["valid"]
    ), key=repr)
    assert got == expected

    pr_cols = ("pr_number", "pr_author_login", "pr_action", "pr_merged", "pr_language", "pr_base_repo_id",
               "fork_forkee_repo_id", "is_bot")
    got_events = sorted(((r["event_id"],) + tuple(r[c] for c in pr_cols) for r in stages.events_table().collect()), key=repr)
    expected_events = []
    for eid, (ev, pr) in want["events"].items():
        fork = bf.fork_id(ev) if ev["event_type"] == "ForkEvent" and not ev["fell_back"] else None
        expected_events.append((eid,) + tuple(pr.get(c) for c in pr_cols[:6]) + (fork, ev["is_bot"]))
    assert got_events == sorted(expected_events, key=repr)

    got_commits = sorted(((r["event_id"], r["sha"], r["commit_pos"], r["author_name"], r["author_email"])
                          for r in stages.commits_table().collect()), key=repr)
    assert got_commits == sorted(
        ((ev["event_id"], sha, pos, name, email) for ev, pos, sha, name, email in want["commits"].values()), key=repr
    )
    got_edges = sorted(((r["actor_login"], r["repo_id"], r["contribution_type"])
                        for r in stages.contributions_table().collect()), key=repr)
    assert got_edges == sorted(want["edges"], key=repr)
