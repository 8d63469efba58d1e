"""Hand-built archive objects covering the awkward cases, checked against the plain-Python rules
and against the specific answers they must give.

Every event, login and file below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import random
import zlib

import pyarrow as pa
import pytest

from devpulse.plans.stages import ArchiveStages
from devpulse.sources import archive
from devpulse.streaming.ingest import LANDED_SCHEMA
from tests import brute_force as bf

PATTERNS = ["[bot]", "-bot", "_bot", "dependabot", "github-actions", "renovate"]
T = dt.datetime(2024, 1, 15, 1, 0)


def ev(i, typ, payload=None, login="dev1", repo=(7, "acme/tool"), created="2024-01-15T00:10:00Z", **extra):
    repo = repo if isinstance(repo, dict) else {"id": repo[0], "name": repo[1]}
    body = {"id": f"e{i}", "type": typ, "actor": {"id": 1, "login": login},
            "repo": repo, "created_at": created}
    if payload is not None:
        body["payload"] = payload
    body.update(extra)
    return json.dumps(body).encode()


PR_MERGED = {"action": "closed", "pull_request": {"number": 5, "merged": True, "user": {"login": "author1"},
                                                  "base": {"repo": {"id": 7, "language": "Python"}}}}
PR_OPENED = {"action": "opened", "pull_request": {"number": 6, "merged": False, "user": {"login": "author2"}}}
PUSH_TWO = {"forced": False, "commits": [
    {"sha": "s1", "author": {"name": "Ann", "email": "ann@example.com"}},
    {"sha": "s2", "author": {"name": "Ben", "email": "ben@example.com"}}]}

MAIN_LINES = [
    ev(1, "PullRequestEvent", PR_MERGED, login="merger1"),
    b"",
    ev(2, "PullRequestEvent", PR_OPENED),
    ev(3, "PullRequestEvent", {"action": "labeled", "pull_request": {}}),
    b"   \t ",
    ev(4, "PushEvent", PUSH_TWO, login="pusher1"),
    ev(5, "PushEvent", {"forced": True, "commits": []}, login="pusher2"),
    ev(6, "ForkEvent", {"forkee": {"id": 9999}}),
    ev(7, "ForkEvent", {}),
    ev(8, "SponsorshipEvent", {"commits": [{"sha": "zz"}]}),
    ev(9, "WatchEvent", {"action": "started", "brand_new_field": [1, 2]}, login="robot"),
    ev(10, "WatchEvent", {"action": "started"}, login="jo-botha"),
    b'{"id": "e11", "type": "WatchEvent"',
    b'{"id": "e12", "type": "WatchEvent", "x": NaN}',
    ev(13, "WatchEvent", {}) + b" trailing",
    b'{"id": "e14", "id": "e14b", "type": "WatchEvent", "repo": {"id": 7, "name": "acme/tool"}, '
    b'"created_at": "2024-01-15 00:20:00"}',
    b'{"id": "e15", "type": "\xff\xfe", "repo": {"id": 7, "name": "a"}, "created_at": 0}',
    ev(16, "PullRequestEvent", {"action": "opened", "pull_request": "x"}),
    ev(17, "PushEvent", {"commits": 3}),
    ev(18, "PushEvent", {"commits": [{"sha": "s3", "author": "x"}]}),
    ev(19, "WatchEvent", {}, created=1705277400),
    ev(20, "WatchEvent", {}, created=1705277400000),
    ev(21, "WatchEvent", {}, created="2024-01-15"),
    ev(22, "WatchEvent", {}, created="2024-01-15T02:00:00+02:00"),
    ev(23, "WatchEvent", {}, created=True),
    ev(24, "WatchEvent", None, actor=None),
    ev(25, "WatchEvent", None, repo={"id": "42", "name": "acme/str-id"}),
    ev(26, "WatchEvent", None, repo={"id": 4.0, "name": "acme/float-id"}),
    ev(27, "WatchEvent", None, repo={"id": 4.5, "name": "acme/bad-id"}),
    ev(28, "PushEvent", {"commits": [{"author": {"name": "N"}}, {"author": {"name": "N"}}]}),
    ev(1, "PullRequestEvent", PR_OPENED, login="merger1"),
    b"[1, 2, 3]",
]


def gz(data: bytes) -> bytes:
    return gzip.compress(data, mtime=0)


def objects():
    main = b"\r\n".join(MAIN_LINES[:6]) + b"\n" + b"\n".join(MAIN_LINES[6:]) + b"\n"
    later = b"\n".join([ev(40, "WatchEvent", {}), ev(4, "PushEvent", PUSH_TWO, login="pusher1")]) + b"\n"
    whole = gz(later)
    bad_crc = bytearray(gz(later))
    bad_crc[-8] ^= 0xFF
    multibyte = gz(ev(41, "WatchEvent", {"title": "café ☃" * 40}) + b"\n" + ev(42, "WatchEvent", {}))
    two_members = gz(ev(43, "WatchEvent", {}) + b"\n") + gz(ev(44, "WatchEvent", {}) + b"\n")
    made = [
        ("land/2024-01-15-0.json.gz", T, gz(main)),
        ("land/2024-01-15-1.json.gz", T + dt.timedelta(hours=1), whole[: len(whole) // 2]),
        ("land/2024-01-15-2.json.gz", T + dt.timedelta(hours=2), bytes(bad_crc)),
        ("land/2024-01-15-3.json.gz", T + dt.timedelta(hours=3), multibyte[: len(multibyte) - 30]),
        ("land/2024-01-15-4.json.gz", T + dt.timedelta(hours=4), two_members),
        ("land/retry/2024-01-15-1.json.gz", T + dt.timedelta(hours=5), whole),
        ("land/notes.txt", T, b"not an archive"),
        ("land/2024-01-15-25.json.gz", T, gz(ev(45, "WatchEvent", {}))),
    ]
    return [{"path": p, "modification_time": m, "length": len(c), "content": c} for p, m, c in made]


@pytest.fixture(scope="module")
def built(spark):
    objs = objects()
    landed = spark.createDataFrame([(o["path"], o["modification_time"], o["length"], o["content"])
                                    for o in objs], LANDED_SCHEMA)
    return ArchiveStages(landed, PATTERNS).materialize(), landed, bf.ingest(objs, PATTERNS)


def test_files_are_audited(built):
    st, _, want = built
    got = sorted((r["path"], r["status"], r["lines"]) for r in st.audit.collect())
    assert got == sorted((p, s, n) for p, _, s, _, n in want["audit"])
    status = dict((p, s) for p, s, _ in got)
    assert status["land/2024-01-15-1.json.gz"] == "truncated"
    assert status["land/2024-01-15-2.json.gz"] == "corrupt"
    assert status["land/2024-01-15-4.json.gz"] == "complete"
    assert "land/notes.txt" not in status and "land/2024-01-15-25.json.gz" not in status


def test_non_archive_names_get_no_hour(spark, built):
    _, landed, _ = built
    hours = {r["path"]: r["file_hour"] for r in archive.parse_file_hours(landed).collect()}
    assert hours["land/notes.txt"] is None and hours["land/2024-01-15-25.json.gz"] is None
    assert hours["land/2024-01-15-4.json.gz"] == dt.datetime(2024, 1, 15, 4)


def test_rejects_match_rules(built):
    st, _, want = built
    got = sorted((r["path"], r["line_no"], r["stage"], r["reason"]) for r in st.rejected.collect())
    assert got == sorted((p, n, s, r) for p, n, s, r, _ in want["rejects"])
    reasons = {n: r for p, n, _, r in got if p.endswith("-0.json.gz")}
    assert reasons[MAIN_LINES.index(b'{"id": "e11", "type": "WatchEvent"') + 1] == "invalid_json"
    assert len(got) >= 8


def test_valid_events_and_times(built):
    st, _, want = built
    got = sorted((r["path"], r["line_no"], r["event_id"], r["created_at"], r["repo_id"], r["actor_login"])
                 for r in st.valid.collect())
    expected = sorted((e["path"], e["line_no"], e["event_id"], e["created_at"].replace(tzinfo=None),
                       e["repo_id"], e["actor_login"]) for e in want["valid"])
    assert got == expected
    by_id = {g[2]: g for g in got}
    assert by_id["e14b"][3] == dt.datetime(2024, 1, 15, 0, 20)
    assert by_id["e19"][3] == by_id["e20"][3] == dt.datetime(2024, 1, 15, 0, 10)
    assert by_id["e22"][3] == dt.datetime(2024, 1, 15, 0, 0)
    assert by_id["e25"][4] == 42 and by_id["e26"][4] == 4
    assert "e23" not in by_id and "e27" not in by_id and "e24" not in by_id


def test_normalised_fields(built):
    st, _, _ = built
    rows = {r["event_id"]: r for r in st.events_table().collect()}
    assert rows["e1"]["pr_author_login"] == "author1" and rows["e1"]["pr_merged"] is True
    assert rows["e1"]["pr_language"] == "Python" and rows["e1"]["actor_login"] == "merger1"
    assert rows["e2"]["pr_merged"] is None
    assert rows["e6"]["fork_forkee_repo_id"] == 9999 and rows["e7"]["fork_forkee_repo_id"] is None
    assert rows["e8"]["event_type"] == "SponsorshipEvent"
    assert json.loads(rows["e9"]["raw_payload"])["brand_new_field"] == [1, 2]
    assert rows["e9"]["is_bot"] is False and rows["e10"]["is_bot"] is True
    assert rows["e16"]["pr_action"] is None


def test_children_of_events(built):
    st, _, want = built
    commits = sorted((r["event_id"], r["sha"], r["commit_pos"], r["forced"]) for r in st.commits_table().collect())
    assert commits == sorted((ev_["event_id"], sha, pos, False) for ev_, pos, sha, _, _ in want["commits"].values())
    assert ("e4", "s1", 0, False) in commits and not any(c[0] in ("e5", "e8", "e17", "e18") for c in commits)
    assert [c[2] for c in commits if c[0] == "e28"] == [0, 1]
    edges = sorted((r["actor_login"], r["repo_id"], r["contribution_type"]) for r in st.contributions_table().collect())
    assert edges == sorted(want["edges"])
    assert ("author1", 7, "pr_author") in edges and ("pusher2", 7, "commit_author") in edges
    assert not any(login == "merger1" for login, _, _ in edges)
    funnel = sorted((r["actor_login"], r["event_type"], r["occurred_at"]) for r in st.funnel_table().collect())
    assert funnel == sorted((k[0], k[2], k[3].replace(tzinfo=None)) for k in want["funnel"])


def test_fallback_rows(built):
    st, _, want = built
    fell = sorted(r["event_id"] for r in st.flagged.where("fell_back").collect())
    assert fell == sorted(e["event_id"] for e in want["valid"] if e["fell_back"])
    assert {"e16", "e17", "e18"} <= set(fell)


def test_first_arrival_wins(built):
    st, _, _ = built
    rows = {r["event_id"]: r for r in st.events_table().collect()}
    assert rows["e1"]["pr_action"] == "closed"
    assert rows["e4"]["path"] == "land/2024-01-15-0.json.gz"


def test_checksum_is_verified():
    data = bytearray(gzip.compress(b'{"a": 1}\n', mtime=0))
    data[-8] ^= 0xFF
    with pytest.raises(zlib.error):
        zlib.decompress(bytes(data), 31)
    assert bf.decode(bytes(data))[0] == "corrupt"


def test_large_objects_are_inflated_once(monkeypatch):
    line = b'{"id": "' + b"x" * 1000 + b'"}'
    whole = gzip.compress(b"\n".join([line] * 80_000), 1, mtime=0)  # 81 MB of lines
    corrupt = whole[:-8] + b"\0" * 8
    seen = []
    inflate = archive._Inflater.__iter__
    monkeypatch.setattr(archive._Inflater, "__iter__", lambda self: seen.append(1) or inflate(self))
    both = (archive.STATUS_COMPLETE, archive.STATUS_TRUNCATED)
    for content, status, count in ((whole, "complete", 80_000), (corrupt, "corrupt", 0), (whole[:-8], "truncated", 80_000)):
        found, lines = archive._decode_file(content, both)
        assert (found, sum(text == line for _, text in lines)) == (status, count)
    assert len(seen) == 3


def landed_rows(spark, contents):
    rows = [(f"land/2024-01-15-{i}.json.gz", T, len(c or b""), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_python_gets_large_objects_in_pieces(spark, monkeypatch):
    schema = archive._ARROW_SCHEMA

    def batch_sizes(batches):
        for batch in batches:
            row = dict.fromkeys(schema.names) | {"status": "complete", "lines": batch.nbytes}
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    monkeypatch.setattr(archive, "_decoder", lambda keep: batch_sizes)
    landed = landed_rows(spark, [random.Random(1).randbytes(12 << 20)])  # made up, not even gzip
    sizes = [r["lines"] for r in ArchiveStages(landed, PATTERNS).materialize().audit.collect()]
    assert sum(sizes) >= 12 << 20 and max(sizes) < 6 << 20


def test_large_objects_keep_every_line_in_order(spark):
    made_up = random.Random(2)
    texts = [made_up.randbytes(500).hex().encode() for _ in range(6_000)]  # 3 MB when compressed
    whole = gz(b"\n".join(texts[:3_000])) + gz(b"\n" + b"\n".join(texts[3_000:])) + b"\0" * 20
    corrupt = whole[:2_500_000] + b"\0" * 64 + whole[2_500_064:]
    contents = [whole, corrupt, gz(texts[0]), b"", None]
    landed = landed_rows(spark, contents).coalesce(1)
    files = {r["file_hour"].hour: (r["status"], r["lines"], r["compressed_bytes"])
             for r in archive.archive_audit(landed).collect()}
    states = [("complete", 6_000), ("corrupt", 0), ("complete", 1), ("truncated", 0), ("truncated", 0)]
    assert files == {i: (*state, len(c or b"")) for i, (state, c) in enumerate(zip(states, contents))}
    lines = archive.archive_scan(landed).where("hour(file_hour) = 0").collect()
    assert [(r["line_no"], bytes(r["line"])) for r in lines] == list(enumerate(texts, 1))
