"""Archives: exact round trip, equal files for equal input, and files of bounded size."""

from __future__ import annotations

import hashlib
import os
from base64 import b32encode
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from devpulse.llm import warc
from devpulse.llm.warc import Archive, read_archive, write_archive
from tests.llm.cases import ODD_TEXTS, table


def pages(spark, rows):
    return table(spark, rows, "page_id", "html").selectExpr("*", "if(page_id % 3 = 0, null, concat('http://a.b/ \r\n', page_id)) as url")


def files(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in sorted(os.listdir(folder)) if name.endswith(".gz")}


def test_round_trip(spark, scratch):
    rows = [*enumerate(ODD_TEXTS), *((100 + i, f"<p>{i % 40}</p>" * 30) for i in range(200))]
    first = {}
    for i, html in sorted(rows):
        first.setdefault(html or "", i)
    write_archive(pages(spark, rows), f"{scratch}/a", Archive(file_bytes=4000))
    found = {r.id: r for r in read_archive(spark, f"{scratch}/a").collect()}
    assert len(found) == len(rows)
    for i, html in rows:
        raw, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), b32encode(hashlib.sha1(raw).digest()).decode())
        again = first[html or ""] != i
        assert (r.type, r.refers_to) == (("revisit", first[html or ""]) if again else ("response", None))
        assert r.payload == (None if again else raw)
    write_archive(pages(spark, rows[::-1]).repartition(5), f"{scratch}/b", Archive(file_bytes=4000))
    assert len(files(f"{scratch}/a")) > 5 and files(f"{scratch}/a") == files(f"{scratch}/b")


def test_each_file_is_read_by_its_own_task(spark, scratch):
    write_archive(pages(spark, [(i, f"<p>{i}</p>" * 50) for i in range(300)]), f"{scratch}/f", Archive(file_bytes=4000))
    parts = read_archive(spark, f"{scratch}/f").select(F.spark_partition_id()).distinct().count()
    assert parts == len(files(f"{scratch}/f")) > 5


def test_hadoop_names_of_stores(monkeypatch):
    opened = []
    monkeypatch.setattr(warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=opened.append)))
    for uri in ("s3a://b/x", "s3://b/x", "wasbs://c@a.blob.core.windows.net/x", "hdfs://n/x", "/x"):
        warc._store(uri)
    assert opened == ["s3://b/x", "s3://b/x", "abfss://c@a.dfs.core.windows.net/x", "hdfs://n/x", "/x"]


def test_small_payloads_and_errors(spark, scratch):
    write_archive(pages(spark, [(1, "a"), (2, "a")]), f"{scratch}/c", Archive(least_shared=2))
    assert {r.type for r in read_archive(spark, f"{scratch}/c").collect()} == {"response"}
    write_archive(pages(spark, []), f"{scratch}/d")
    assert read_archive(spark, f"{scratch}/d").count() == 0
    with pytest.raises(Exception, match="has no id"):
        write_archive(pages(spark, [(None, "a")]), f"{scratch}/e")
