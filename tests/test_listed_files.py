"""Files that stored history lists are read again, so that a failed load loses nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from devpulse.plans import jobs
from devpulse.sources.archive import file_hour_of


def test_backfill_reads_files_that_history_lists_as_failed(spark, small_dir, scratch):
    for name in os.listdir(small_dir):
        if name != "pipeline_files.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(scratch, name))
    ledger = spark.read.parquet(f"{small_dir}/pipeline_files.parquet")
    failed = jobs.landed(spark, small_dir).select(
        F.col("path").alias("filename"), F.lit("2024-01-20 00:00:00").cast("timestamp").alias("sim_hour"),
        F.col("modification_time").alias("ingested_at"), F.lit(0).alias("event_count"), F.lit("failed").alias("status"),
    )
    ledger.unionByName(failed.select(ledger.columns)).write.parquet(f"{scratch}/pipeline_files.parquet")
    expected = {tuple(r) for r in jobs.late_file_backfill(spark, small_dir).collect()}
    assert expected and {tuple(r) for r in jobs.late_file_backfill(spark, scratch).collect()} == expected


def test_names_and_ids_end_where_the_text_ends(spark):
    names = spark.createDataFrame([("2024-01-15-3.json.gz",), ("2024-01-15-3.json.gz\n",)], "name string")
    hours = [r[0] for r in names.select(file_hour_of(F.col("name"))).collect()]
    assert hours[0] is not None and hours[1] is None


def test_all_questions_return_rows_with_parameters(spark, small_dir):
    rows = jobs.run_analyst_queries(spark, small_dir, {"top_languages": {"min_merged": 10**9}}).collect()
    assert {r.question for r in rows} <= set(jobs.ANALYST_QUESTIONS) - {"top_languages"}
    assert all(r.row.startswith("{") for r in rows)
