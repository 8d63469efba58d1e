"""Hourly archive objects: file names, hours, decompression and line splitting.

An archive object is one gzipped JSON-lines file named ``YYYY-MM-DD-H.json.gz`` (UTC, hour not
zero-padded). Objects arrive as rows shaped like Spark's ``binaryFile`` source:
``path, modification_time, length, content``.

Gzip cannot be split and Spark has no built-in gzip function, so decompression is the one step
that runs Python on executors (``mapInArrow``): each task takes its own files in pieces, inflates them
in bounded chunks and streams out Arrow batches of lines, so its memory doesn't grow with the files.
Everything after that is Column expressions.
"""

from __future__ import annotations

import sys
import tempfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import configure_session

# The decoder runs in Python workers, which may not have this package installed; ship this
# module's functions by value with the task instead of importing them by name there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File-name rule of the archive: date, dash, hour of one or two digits, ".json.gz".
ARCHIVE_NAME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})-([0-9]{1,2})\.json\.gz\z"

STATUS_COMPLETE = "complete"
STATUS_TRUNCATED = "truncated"
STATUS_CORRUPT = "corrupt"

# Files go to Python in pieces of this many bytes, and decompressed bytes are inflated in slices of
# at most the chunk size, so one huge file never sits in memory.
_PIECE_BYTES = 1 << 20
_INFLATE_CHUNK = 1 << 20
# A file's inflated text, compressed again, waits in memory up to this size and then on local disk.
_HELD_BYTES = 1 << 20
# Rows and bytes of lines after which an Arrow batch is emitted.
_BATCH_ROWS = 8192
_BATCH_BYTES = 2 << 20


def file_name_of(path: Column) -> Column:
    """Last ``/``-separated segment of an object path."""
    return F.substring_index(path, "/", -1)


def file_hour_of(file_name: Column) -> Column:
    """UTC hour named by an archive file name, or NULL when the name is not an archive file."""
    parts = [F.regexp_extract(file_name, ARCHIVE_NAME_PATTERN, i) for i in range(1, 5)]
    matches = file_name.rlike(ARCHIVE_NAME_PATTERN)
    hour = F.try_make_timestamp(
        parts[0].cast("int"),
        parts[1].cast("int"),
        parts[2].cast("int"),
        parts[3].cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(matches, hour)


def file_name_for_hour(hour: Column) -> Column:
    """Archive file name of an hour: ``YYYY-MM-DD-H.json.gz`` with the hour not zero-padded."""
    return F.concat(
        F.date_format(hour, "yyyy-MM-dd"),
        F.lit("-"),
        F.hour(hour).cast("string"),
        F.lit(".json.gz"),
    )


def parse_file_hours(landed: DataFrame) -> DataFrame:
    """One row per landed object: ``path, file_name, file_hour`` (NULL for non-archive names)."""
    name = file_name_of(F.col("path"))
    return landed.select("path", name.alias("file_name"), file_hour_of(name).alias("file_hour"))


def hour_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Hours of ``[start, end)`` (UTC) with their archive file names: ``hour, file_name``.

    The calendar is generated by Spark from the two bounds; it has one row per hour.
    """
    configure_session(spark)
    bounds = spark.range(1).select(
        F.to_timestamp(F.lit(start)).alias("s"), F.to_timestamp(F.lit(end)).alias("e")
    )
    hours = bounds.where(F.col("s") < F.col("e")).select(
        F.explode(
            F.sequence(F.col("s"), F.col("e") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour")
    )
    return hours.select("hour", file_name_for_hour(F.col("hour")).alias("file_name"))


def archive_objects(landed: DataFrame) -> DataFrame:
    """Landed rows that are archive files, with their ``file_hour``; markers and others dropped."""
    hour = file_hour_of(file_name_of(F.col("path")))
    return landed.withColumn("file_hour", hour).where(F.col("file_hour").isNotNull())


# What only the last row of each file holds.
FILE_COLUMNS = ("status", "lines", "compressed_bytes")

_DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("file_hour", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("compressed_bytes", T.LongType()),
    ]
)


class _Inflater:
    """Iterate decompressed slices of a gzip object, given whole or as its pieces in order.

    Raises ``zlib.error`` on invalid compressed data, a wrong checksum or length, or trailing
    bytes that are not gzip. After iteration ``complete`` tells whether the stream ended with a
    valid trailer (True) or the bytes stopped before the end of the stream (False).
    Concatenated gzip members are read in turn, as gzip readers do; zero bytes may follow the last.
    """

    def __init__(self, content: bytes | Iterable[bytes]):
        self.pieces = [content] if isinstance(content, bytes) else content
        self.complete = False

    def __iter__(self) -> Iterator[bytes]:
        inflater = zlib.decompressobj(wbits=31)
        data, padded = b"", False
        for piece in self.pieces:
            data += piece
            while data:
                if inflater.eof:
                    padded = padded or data[:1] == b"\x00"
                    if padded and not data.strip(b"\x00"):
                        data = b""
                        break
                    if data == b"\x1f" and not padded:
                        break  # the next piece tells whether another member starts here
                    if padded or data[:2] != b"\x1f\x8b":
                        raise zlib.error("bytes after the gzip stream are not gzip")
                    inflater = zlib.decompressobj(wbits=31)
                out = inflater.decompress(data, _INFLATE_CHUNK)
                while out:
                    yield out
                    out = b"" if inflater.eof else inflater.decompress(inflater.unconsumed_tail, _INFLATE_CHUNK)
                data = inflater.unused_data
        if data:
            raise zlib.error("bytes after the gzip stream are not gzip")
        self.complete = inflater.eof


def _split_lines(pieces) -> Iterator[tuple[int, bytes]]:
    """Split a byte stream on 0x0A; yield ``(line_no, trimmed)`` for non-blank pieces.

    Pieces are numbered from 1, blank ones included; each loses ASCII white space at both ends.
    """
    carry = b""
    line_no = 0
    for piece in pieces:
        chunk = carry + piece
        parts = chunk.split(b"\n")
        carry = parts.pop()
        for part in parts:
            line_no += 1
            trimmed = part.strip()
            if trimmed:
                yield line_no, trimmed
    line_no += 1
    trimmed = carry.strip()
    if trimmed:
        yield line_no, trimmed


_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("modification_time", pa.timestamp("us", tz="UTC")),
        ("file_hour", pa.timestamp("us", tz="UTC")),
        ("line_no", pa.int64()),
        ("line", pa.binary()),
        ("status", pa.string()),
        ("lines", pa.int64()),
        ("compressed_bytes", pa.int64()),
    ]
)


def _decode_file(content: bytes | Iterable[bytes], keep: tuple[str, ...]):
    """Return ``(status, lines)`` for one object; ``lines`` iterates ``(line_no, line)``.

    No line may leave before the checksum is known, because a corrupt file must give none. Until
    then the inflated text waits in a fast compression, about as small as the object itself and on
    disk if that is large, so a file of any size is inflated once and never held in memory.
    """
    inflater = _Inflater(content)
    held, sizes = tempfile.SpooledTemporaryFile(_HELD_BYTES), []
    try:
        for piece in inflater:
            packed = pa.compress(piece, codec="zstd", asbytes=True)
            held.write(packed)
            sizes.append((len(packed), len(piece)))
    except zlib.error:
        held.close()
        return STATUS_CORRUPT, iter(())
    status = STATUS_COMPLETE if inflater.complete else STATUS_TRUNCATED
    if status not in keep:
        held.close()
        return status, iter(())
    return status, _split_lines(_held_pieces(held, sizes))


def _held_pieces(held, sizes: list[tuple[int, int]]) -> Iterator[bytes]:
    """The inflated pieces that were written to ``held``; it is closed, and so removed, at the end."""
    with held:
        held.seek(0)
        for packed, size in sizes:
            yield pa.decompress(held.read(packed), size, codec="zstd", asbytes=True)


def _file_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, dict, bytes]]:
    """Each piece of the partition's files, with its file's number and columns."""
    number = 0
    for batch in batches:
        for row, piece in zip(batch.drop_columns(["piece"]).to_pylist(), batch.column("piece")):
            number += row["start"] == 0
            yield number, row, piece.as_py() or b""


def _decoder(keep: tuple[str, ...]):
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Inflate every file of the partition into line rows plus one trailer row per file."""
        columns: dict[str, list] = {name: [] for name in _ARROW_SCHEMA.names}

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)
            for values in columns.values():
                values.clear()
            return batch

        def add(*row):
            for values, value in zip(columns.values(), row):
                values.append(value)

        waiting = 0
        for _, pieces in groupby(_file_pieces(batches), key=itemgetter(0)):
            first = next(pieces)
            file = first[1]
            origin = file["path"], file["modification_time"], file["file_hour"]
            status, lines = _decode_file((piece for _, _, piece in chain([first], pieces)), keep)
            count = 0
            for line_no, line in lines:
                add(*origin, line_no, line, None, None, None)
                count += 1
                waiting += len(line)
                if len(columns["path"]) >= _BATCH_ROWS or waiting >= _BATCH_BYTES:
                    yield flush()
                    waiting = 0
            add(*origin, None, None, status, count, file["compressed_bytes"])
        if columns["path"]:
            yield flush()

    return decode_partition


def decode_archives(
    landed: DataFrame, keep: tuple[str, ...] = (STATUS_COMPLETE, STATUS_TRUNCATED)
) -> DataFrame:
    """Inflate every archive object into line rows and one trailer row per file.

    Line rows carry ``line_no`` and ``line``; the trailer row has NULL ``line_no`` and carries
    ``status`` (complete, truncated or corrupt), ``lines`` (recovered line count) and
    ``compressed_bytes``. Only files whose status is in ``keep`` give line rows, so a corrupt
    file yields only its trailer. Files are independent, so the work is a narrow per-partition
    map with no shuffle.
    """
    objects = archive_objects(landed).select("path", "modification_time", "file_hour", "content")
    return file_pieces(spread_objects(objects)).mapInArrow(_decoder(tuple(keep)), _DECODED_SCHEMA)


def file_pieces(objects: DataFrame) -> DataFrame:
    """Cut every object's content into rows of bounded size, in order and in the same partition.

    Arrow batches are limited in bytes but never split a row, so whole files would each have to fit
    in a Python worker. An empty object gives one empty piece.
    """
    size = F.coalesce(F.length("content"), F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), size, F.lit(_PIECE_BYTES)))
    return objects.select("*", size.cast("bigint").alias("compressed_bytes"), starts.alias("start")).select(
        "path", "modification_time", "file_hour", "compressed_bytes", "start",
        F.substring("content", F.col("start") + 1, F.lit(_PIECE_BYTES)).alias("piece"),
    )


def spread_objects(objects: DataFrame) -> DataFrame:
    """Spread archive objects over at least as many partitions as the cluster has cores.

    A table of landed objects can pack many files into one input split, and inflating and
    checking them in one task would serialise the whole ingest. When the scan has fewer splits
    than cores, the compressed objects (a bounded amount: fewer splits than cores) are
    hash-partitioned by path so each file is inflated in its own task. A scan that is already
    wide, as at scale, is left alone and never pays this shuffle.
    """
    if objects.isStreaming:
        return objects
    cores = objects.sparkSession.sparkContext.defaultParallelism
    if objects.rdd.getNumPartitions() >= cores:
        return objects
    return objects.repartition(cores, "path")


def salvaged_lines(decoded: DataFrame) -> DataFrame:
    """Line rows of :func:`decode_archives` (all readable lines of every archive file)."""
    return decoded.where(F.col("line_no").isNotNull()).select(
        "path", "modification_time", "file_hour", "line_no", "line"
    )


def audit_rows(decoded: DataFrame) -> DataFrame:
    """Trailer rows of :func:`decode_archives`: one status row per archive file."""
    return decoded.where(F.col("line_no").isNull()).select(
        "path", "modification_time", "file_hour", "status", "compressed_bytes", "lines"
    )


def archive_salvage(landed: DataFrame) -> DataFrame:
    """Every readable line of every archive file, the readable prefix of truncated files included.

    Columns: ``path, file_hour, line_no, line``. Corrupt files give no lines.
    """
    return salvaged_lines(decode_archives(landed)).select("path", "file_hour", "line_no", "line")


def archive_audit(landed: DataFrame) -> DataFrame:
    """Status of every archive file so damaged ones can be fetched again.

    Columns: ``path, file_hour, status, compressed_bytes, lines``.
    """
    return audit_rows(decode_archives(landed)).select(
        "path", "file_hour", "status", "compressed_bytes", "lines"
    )


def archive_scan(landed: DataFrame) -> DataFrame:
    """Lines of the archive files that decompress completely, for trusted input.

    The decoder already holds a file's lines until its checksum is known, so truncated and
    corrupt files are dropped inside the same single pass.
    """
    decoded = decode_archives(landed, keep=(STATUS_COMPLETE,))
    return salvaged_lines(decoded).select("path", "file_hour", "line_no", "line")
