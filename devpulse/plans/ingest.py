"""Idempotent ingest of landed archive files into a lake.

One call of :func:`ingest_files` is one batch, used alike by the batch job and by every
Structured Streaming trigger:

1. Keep archive files of the window that the lake's ledger does not list yet.
2. Name the batch by its file set (count and an order-free hash of the paths), so a retry of
   the same files after a stop gets the same key and overwrites its own partial output.
3. Inflate and check every line once, writing the checked lines and file statuses to a
   staging table; every output below is a projection of that table.
4. Deduplicate within the batch by first arrival and stage the result, then keep only keys
   not yet stored (insert-if-absent against history plus committed batches; a bounded
   batch's keys are broadcast, so stored tables are scanned, never shuffled), and write the
   four tables, the quarantine, the per-file metrics and the backfill report.
5. Write the ledger rows last. They are the commit: readers only see batches listed there, and
   a file the ledger lists is never ingested again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators import dedup, merge
from devpulse.operators.normalize import EventRule
from devpulse.plans.stages import ArchiveStages, in_window
from devpulse.session import small_python_batches
from devpulse.sources import lake as lk
from devpulse.sources.lake import Lake
from devpulse.sources.windows import WINDOW_END, WINDOW_START


# The ledger holds one short row per ingested file. Up to this many listed paths (about 100
# bytes each) are broadcast to the landed scan; beyond it the anti-join is a sort-merge join.
BROADCAST_LEDGER_ROWS = 2_000_000


def pending_objects(lake: Lake, landed: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Archive objects of the window that no batch of this lake has ingested yet.

    The ledger of stored history doesn't count: a file that an earlier load lists, say as failed,
    is read again, and the merge keeps events that are stored already from being added twice.

    Paths are unique in a landing folder (each re-fetch lands under a new path), so objects are
    not deduplicated here: that would shuffle every compressed file. The listed paths are
    counted first and broadcast only below :data:`BROADCAST_LEDGER_ROWS`, so the file contents
    stay where the scan read them.
    """
    listed = lake.batch_rows(lk.LEDGER).select(F.col("filename").alias("path")).distinct()
    objects = in_window(landed, start, end)
    count = listed.count()
    if count == 0:
        return objects
    if count <= BROADCAST_LEDGER_ROWS:
        listed = F.broadcast(listed)
    return objects.join(listed, "path", "left_anti")


def batch_key(objects: DataFrame) -> str | None:
    """A name for a set of files: their count and the XOR of 64-bit path hashes.

    The XOR does not depend on order or partitioning, so the same files always give the same
    key. Returns None for an empty set.
    """
    row = objects.agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(path))").alias("h")
    ).first()
    if not row or not row["n"]:
        return None
    return f"{row['n']:07d}-{row['h'] & 0xFFFFFFFFFFFFFFFF:016x}"


def file_report(
    stages: ArchiveStages, winners: DataFrame, stored_events: DataFrame, batch_rows: int | None = None
) -> DataFrame:
    """Per file of the batch: status, accepted lines and events new to the lake.

    ``winners`` are the batch's deduplicated events with the ``path`` they first arrived in. An
    event is new for that file unless its id is already stored.
    """
    fresh = merge.without_stored(
        winners.select("event_id", "path"), stored_events.select("event_id"), ["event_id"], batch_rows
    )
    new_counts = fresh.groupBy("path").agg(F.count(F.lit(1)).alias("new_events"))
    valid_counts = stages.flagged.groupBy("path").agg(
        F.count_if(F.col("reject_stage").isNull()).alias("valid_events")
    )
    return (
        stages.audit.select("path", "file_hour", "status")
        .join(valid_counts, "path", "left")
        .join(new_counts, "path", "left")
        .select(
            "path",
            "file_hour",
            "status",
            F.coalesce("valid_events", F.lit(0)).cast("bigint").alias("valid_events"),
            F.coalesce("new_events", F.lit(0)).cast("bigint").alias("new_events"),
        )
    )


def new_columns(lake: Lake, events: DataFrame, committed: list[str]) -> dict[str, DataFrame]:
    """The record of columns that user rules add to the events table for the first time, if any.

    A column keeps the type that it was first stored with; another one is an error, since files
    with both could not be read together.
    """
    known = {f.name: f.dataType.simpleString() for f in lake.schema(lk.EVENTS, committed).fields}
    found = {c: events.schema[c].dataType.simpleString() for c in dedup.added_columns(events)}
    for name, kind in found.items():
        if known.get(name, kind) != kind:
            raise ValueError(f"column {name} is stored as {known[name]}, not {kind}")
    fresh = [(name, kind) for name, kind in found.items() if name not in known]
    return {lk.ADDED_COLUMNS: lake.spark.createDataFrame(fresh, lk.TABLE_SCHEMAS[lk.ADDED_COLUMNS])} if fresh else {}


def ingest_files(
    lake: Lake,
    landed: DataFrame,
    bot_patterns: Sequence[str],
    start: str | None = WINDOW_START,
    end: str | None = WINDOW_END,
    rules: Iterable[EventRule] | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> str | None:
    """Ingest the landed archive files the lake has not seen; return the batch key (or None).

    ``landed`` has the binary-file shape ``path, modification_time, length, content``.
    ``on_table_written`` is called with each table name after it is written (before the
    ledger commit for all but the ledger), which lets callers observe or interrupt a batch.
    """
    spark = lake.spark
    todo = pending_objects(lake, landed, start, end)
    key = batch_key(todo)
    if key is None:
        return None
    committed = lake.committed_keys()

    lines_path = lake.staging_path("lines", key)
    with small_python_batches(landed.sparkSession):
        ArchiveStages(todo, bot_patterns, rules).staging_frame().write.mode("overwrite").parquet(lines_path)
    stages = ArchiveStages.from_staged(spark.read.parquet(lines_path), bot_patterns, rules)

    # Deduplicate within the batch once and stage the result: its row count (read from Parquet
    # metadata) bounds the batch keys, which decides how they meet the stored tables.
    deduped = {
        lk.EVENTS: stages.events_table(),
        lk.COMMITS: stages.commits_table(),
        lk.CONTRIBUTIONS: stages.contributions_table(),
        lk.FUNNEL: stages.funnel_table(),
    }
    staged_paths = {name: lake.staging_path(name, key) for name in deduped}
    lk.run_concurrently(
        [lambda n=name: deduped[n].write.mode("overwrite").parquet(staged_paths[n]) for name in deduped]
    )
    batch = {name: spark.read.parquet(path) for name, path in staged_paths.items()}
    rows = {name: df.count() for name, df in batch.items()}

    stored_events = lake.table(lk.EVENTS, committed)
    new_events = merge.absent_events(stored_events, batch[lk.EVENTS], rows[lk.EVENTS])
    new_commits = merge.absent_commits(
        lake.table(lk.COMMITS, committed), batch[lk.COMMITS], keep_position=True,
        new_rows=rows[lk.COMMITS],
    )
    new_edges = merge.absent_contributions(
        lake.table(lk.CONTRIBUTIONS, committed), batch[lk.CONTRIBUTIONS], rows[lk.CONTRIBUTIONS]
    )
    new_funnel = merge.absent_funnel(
        lake.table(lk.FUNNEL, committed), batch[lk.FUNNEL], rows[lk.FUNNEL]
    )
    ledger = stages.ledger.withColumn("ingested_at", F.current_timestamp())
    lake.write_tables(
        key,
        {
            **new_columns(lake, batch[lk.EVENTS], committed),
            lk.EVENTS: new_events,
            lk.COMMITS: new_commits,
            lk.CONTRIBUTIONS: new_edges,
            lk.FUNNEL: new_funnel,
            lk.QUARANTINE: stages.rejected,
            lk.METRICS: stages.file_metrics.join(stages.audit.select("path", "modification_time"), "path"),
            lk.FILE_REPORT: file_report(stages, batch[lk.EVENTS], stored_events, rows[lk.EVENTS]),
            lk.LEDGER: ledger,
        },
        on_table_written,
    )
    for path in staged_paths.values():
        lk.remove_own_path(spark, path)
    lk.remove_own_path(spark, lines_path)
    return key
