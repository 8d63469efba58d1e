"""Ingest into a lake: batch, rerun, a crash between table writes, a multi-trigger stream and a
stream redelivered from scratch all end with the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from devpulse.plans import jobs
from devpulse.plans.ingest import ingest_files
from devpulse.plans.stages import ArchiveStages, in_window
from devpulse.sources import lake as lk
from devpulse.sources.lake import Lake
from devpulse.streaming.ingest import landed_table_stream, stream_ingest

TABLES = (lk.EVENTS, lk.COMMITS, lk.CONTRIBUTIONS, lk.FUNNEL)


class Interrupted(Exception):
    pass


def snapshot(lake):
    out = {}
    for name in TABLES + (lk.LEDGER,):
        df = lake.table(name)
        if name == lk.LEDGER:
            df = df.drop("ingested_at")
        out[name] = sorted((tuple(r) for r in df.collect()), key=repr)
    return out


@pytest.fixture(scope="module")
def source(spark, small_dir):
    return jobs.landed(spark, small_dir), jobs.bot_patterns(spark, small_dir)


@pytest.fixture(scope="module")
def clean(spark, source):
    root = spark.conf.get("spark.checkpoint.dir")
    lake = Lake(spark, os.path.join(root, "clean-lake"))
    landed, patterns = source
    assert ingest_files(lake, landed, patterns) is not None
    return lake, snapshot(lake)


def test_batch_tables_equal_first_arrival_stages(spark, source, clean):
    landed, patterns = source
    lake, tables = clean
    st = ArchiveStages(in_window(landed), patterns).materialize()
    events = st.events_table().select(*lk.TABLE_SCHEMAS[lk.EVENTS].fieldNames())
    assert tables[lk.EVENTS] == sorted((tuple(r) for r in events.collect()), key=repr)
    assert len(tables[lk.EVENTS]) == len({r[0] for r in tables[lk.EVENTS]})


def test_rerun_adds_nothing(spark, source, clean):
    landed, patterns = source
    lake, tables = clean
    assert ingest_files(lake, landed, patterns) is None
    assert snapshot(lake) == tables


def test_crash_between_tables_then_rerun_equals_clean_run(spark, source, clean, scratch):
    landed, patterns = source
    lake = Lake(spark, os.path.join(scratch, "lake"))

    def stop_after_commits(name):
        if name == lk.COMMITS:
            raise Interrupted(name)

    with pytest.raises(Interrupted):
        ingest_files(lake, landed, patterns, on_table_written=stop_after_commits)
    assert lake.committed_keys() == []
    assert lake.table(lk.EVENTS).count() == 0
    ingest_files(lake, landed, patterns)
    assert snapshot(lake) == clean[1]


def split_landing(spark, landed, folder, parts):
    """Write the landed objects as ``parts`` Parquet files in arrival order, oldest first."""
    # A tiny test table: a single global ordering is fine here.
    ordered = landed.withColumn("arrival", F.percent_rank().over(Window.orderBy("modification_time", "path")))
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        cond = (F.col("arrival") >= lo) & ((F.col("arrival") < hi) if i < parts - 1 else F.lit(True))
        ordered.where(cond).drop("arrival").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def test_stream_in_several_triggers_equals_batch(spark, source, clean, scratch):
    landed, patterns = source
    landing = split_landing(spark, landed, os.path.join(scratch, "landing"), 3)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    stream = landed_table_stream(spark, f"{landing}/part=*", max_files_per_trigger=1)
    query = stream_ingest(stream, lake, patterns, os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    assert len(lake.committed_keys()) == 3
    assert snapshot(lake) == clean[1]

    # Everything redelivered (checkpoint lost): every file is in the ledger, nothing is added.
    again = stream_ingest(landed_table_stream(spark, f"{landing}/part=*"), lake, patterns,
                          os.path.join(scratch, "checkpoint-2"))
    again.awaitTermination()
    assert snapshot(lake) == clean[1]


def test_history_merge_skips_stored_keys(spark, small_dir, scratch):
    lake = Lake(spark, os.path.join(scratch, "lake"), history=small_dir)
    stored = lake.table(lk.EVENTS).count()
    ingest_files(lake, jobs.landed(spark, small_dir), jobs.bot_patterns(spark, small_dir))
    events = lake.table(lk.EVENTS)
    assert events.count() == events.select("event_id").distinct().count()
    assert events.count() >= stored
    before = snapshot(lake)
    ingest_files(lake, jobs.landed(spark, small_dir), jobs.bot_patterns(spark, small_dir))
    assert snapshot(lake) == before
