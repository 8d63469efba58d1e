"""Hour naming, pending hours, the next file to fetch and the high-water mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from devpulse.operators import quality
from devpulse.sources import archive

LEDGER = "filename string, sim_hour timestamp, ingested_at timestamp, event_count int, status string"
START, END = "2024-01-15 00:00:00", "2024-01-21 00:00:00"


def ledger(spark, hours, status="done"):
    rows = [(f"f{h}", dt.datetime(2024, 1, 15) + dt.timedelta(hours=h), None, 1, status) for h in hours]
    return spark.createDataFrame(rows, LEDGER)


def test_file_names_follow_the_clock(spark):
    """Two days around a leap day and a change of month, against names that Python formats."""
    first = dt.datetime(2024, 2, 28, 17)
    calendar = archive.hour_calendar(spark, str(first), str(first + dt.timedelta(hours=50)))
    hours = [first + dt.timedelta(hours=i) for i in range(50)]
    assert sorted(map(tuple, calendar.select("hour", "file_name").collect())) == [(h, f"{h:%Y-%m-%d}-{h.hour}.json.gz") for h in hours]


def test_name_round_trip_over_window(spark):
    calendar = archive.hour_calendar(spark, START, END)
    back = calendar.select("hour", archive.file_hour_of(F.col("file_name")).alias("parsed"))
    assert calendar.count() == 144
    assert back.where("hour <=> parsed").count() == 144


def test_nothing_pending_before_first_hour_closes(spark):
    empty = ledger(spark, [])
    assert quality.pending_hours(spark, empty, START, END, "2024-01-15 00:30:00").count() == 0
    first = quality.next_pending_file(spark, empty, START, END, "2024-01-15 02:00:00").collect()
    assert [r["file_name"] for r in first] == ["2024-01-15-0.json.gz"]


def test_pending_after_mark(spark):
    done = ledger(spark, [0, 1, 2])
    nxt = quality.next_pending_file(spark, done, START, END, "2024-01-15 04:00:00").collect()
    assert [r["hour"] for r in nxt] == [dt.datetime(2024, 1, 15, 3)]
    full = ledger(spark, range(144))
    assert quality.next_pending_file(spark, full, START, END).count() == 0


def test_mark_skips_failed_and_never_moves_back(spark):
    rows = ledger(spark, range(6)).unionByName(ledger(spark, [7], status="partial"))
    mark = quality.high_water_mark(spark, rows, START, END).first()
    assert mark["mark"] == dt.datetime(2024, 1, 15, 5)
    assert mark["next_file_name"] == "2024-01-15-6.json.gz"
    later = rows.unionByName(ledger(spark, [3]))
    assert quality.high_water_mark(spark, later, START, END).first()["mark"] == dt.datetime(2024, 1, 15, 5)


def test_mark_null_until_first_hour_and_final_at_end(spark):
    gap_first = quality.high_water_mark(spark, ledger(spark, [1, 2]), START, END).first()
    assert gap_first["mark"] is None and gap_first["next_file_name"] == "2024-01-15-0.json.gz"
    full = quality.high_water_mark(spark, ledger(spark, range(144)), START, END).first()
    assert full["mark"] == dt.datetime(2024, 1, 20, 23) and full["next_file_name"] is None
