"""Streaming from a landing folder with Spark's binary-file source, several triggers, including a
truncated file whose whole copy lands later under a new path.

Every event and file here is made up for the test.
"""

from __future__ import annotations

import gzip
import json
import os
import time

from devpulse.plans.ingest import ingest_files
from devpulse.sources import lake as lk
from devpulse.sources.lake import Lake
from devpulse.streaming.ingest import landing_files, landing_stream, stream_ingest

PATTERNS = ["[bot]"]


def event(i, hour, typ="WatchEvent", login="dev"):
    return json.dumps({
        "id": f"s{i}", "type": typ, "actor": {"id": i, "login": f"{login}{i % 3}"},
        "repo": {"id": 100 + i % 4, "name": f"acme/r{i % 4}"},
        "created_at": f"2024-01-15T{hour:02d}:{i % 60:02d}:00Z", "payload": {},
    }).encode()


def archive(hour, ids):
    return gzip.compress(b"\n".join(event(i, hour) for i in ids) + b"\n", mtime=0)


def land(folder, name, data):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)
    time.sleep(1.1)  # distinct modification times keep the arrival order


def rows(lake, name):
    df = lake.table(name)
    if name == lk.LEDGER:
        df = df.drop("ingested_at")
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_stream_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    whole = archive(1, range(10, 30))
    land(landing, "a/2024-01-15-0.json.gz", archive(0, range(0, 12)))
    land(landing, "a/2024-01-15-1.json.gz", whole[: len(whole) // 2])
    land(landing, "b/2024-01-15-1.json.gz", whole)
    land(landing, "a/2024-01-15-2.json.gz", archive(2, range(25, 40)))
    land(landing, "a/notes.txt", b"not an archive")

    streamed = Lake(spark, os.path.join(scratch, "streamed"))
    query = stream_ingest(landing_stream(spark, landing, max_files_per_trigger=1), streamed, PATTERNS,
                          os.path.join(scratch, "checkpoint"))
    query.awaitTermination()

    batch = Lake(spark, os.path.join(scratch, "batch"))
    ingest_files(batch, landing_files(spark, landing), PATTERNS)

    for name in (lk.EVENTS, lk.CONTRIBUTIONS, lk.FUNNEL):
        assert rows(streamed, name) == rows(batch, name)
    ids = {r[0] for r in rows(streamed, lk.EVENTS)}
    assert ids == {f"s{i}" for i in range(40)}
    def short(path):
        return os.path.basename(os.path.dirname(path)) + "/" + os.path.basename(path)

    statuses = {short(r[0]): r[3] for r in rows(streamed, lk.LEDGER)}
    assert statuses["a/2024-01-15-1.json.gz"] == "partial"
    assert statuses["b/2024-01-15-1.json.gz"] == "done"
    assert "a/notes.txt" not in statuses
    report = {short(r[0]): (r[3], r[4]) for r in rows(streamed, lk.FILE_REPORT)}
    cut_lines = report["a/2024-01-15-1.json.gz"][0]
    assert 0 < cut_lines < 20
    # The whole copy adds only the events that the first file and the cut copy did not carry.
    assert report["b/2024-01-15-1.json.gz"] == (20, 20 - max(2, cut_lines))
