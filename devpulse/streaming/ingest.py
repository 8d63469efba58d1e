"""Continuous ingest of landed archive objects with Structured Streaming.

Landed objects are read as a file stream (``binaryFile`` over a landing folder, or a table of
landed objects in the same shape) in landing order. Every trigger runs the same idempotent batch
as the batch job (:func:`devpulse.plans.ingest.ingest_files`) inside ``foreachBatch``:

* the stream checkpoint records which objects each trigger took, so a restart resumes;
* a trigger that stopped part-way is re-run on the same objects and overwrites its own output;
* the ledger decides what is already stored, so a discarded checkpoint or a redelivery only
  replays objects whose files are then skipped;
* nothing is dropped for being late: there is no event-time watermark, only insert-if-absent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators.normalize import EventRule
from devpulse.plans.ingest import ingest_files
from devpulse.session import configure_session
from devpulse.sources.lake import Lake
from devpulse.sources.windows import WINDOW_END, WINDOW_START

# Shape of a landed object, as the binary-file source returns it.
LANDED_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


# Schema of Spark's binary-file source, which names the landing time ``modificationTime``.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _landed_shape(files: DataFrame) -> DataFrame:
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """Every object below a landing folder as ``path, modification_time, length, content``."""
    configure_session(spark)
    reader = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _landed_shape(reader.option("recursiveFileLookup", "true").load(landing))


def landing_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every object below a landing folder as ``path, modification_time, length, content``.

    Each re-fetch must land under a new path: the file source takes a path once.
    """
    configure_session(spark)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _landed_shape(reader.load(landing))


def landed_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table of landed objects (same shape as the binary-file source).

    ``path`` is a folder or a glob; every new Parquet file is picked up by a later trigger.
    """
    configure_session(spark)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_ingest(
    landed: DataFrame,
    lake: Lake,
    bot_patterns: Sequence[str],
    checkpoint: str,
    start: str | None = WINDOW_START,
    end: str | None = WINDOW_END,
    rules: Iterable[EventRule] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream; each trigger appends only keys the lake does not hold yet.

    ``available_now`` processes everything landed so far and stops; otherwise the stream runs
    every ``processing_time`` (default one minute) until stopped. Per-trigger ingest counts
    land in the lake's ``ingest_metrics`` table next to the ledger.
    """

    def run_trigger(batch: DataFrame, batch_id: int) -> None:
        ingest_files(lake, batch, bot_patterns, start, end, rules, on_table_written)

    writer = (
        landed.writeStream.foreachBatch(run_trigger)
        .option("checkpointLocation", checkpoint)
        .queryName(f"devpulse-ingest-{abs(hash(lake.root)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
