"""WARC archives: a deterministic sharded writer, and a reader.

Records are sorted by id and packed into files of about equal compressed size, so equal input
gives equal files. Of records with equal payloads one is stored in full and the others refer to
it. Tasks write files under temporary names; the manifest lists what finished tasks wrote, and
only those files get their final names, so lost executors and repeated tasks leave no trace.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.steps import stored
from devpulse.llm.words import blocks
from devpulse.session import work_dir

_ID = "urn:record:"
_READ = 1 << 20
_MANIFEST = "file long, path string, records long, bytes long"
_RECORDS = "id long, url string, type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


@dataclass(frozen=True)
class Archive:
    """``file_bytes`` is the compressed size at which a new file begins.

    Payloads under ``least_shared`` bytes are always stored in full.
    """

    file_bytes: int = 1 << 30
    least_shared: int = 0
    date: str = "2024-01-01T00:00:00Z"

    def record(self, key: int, url: str | None, digest: str, size: int, payload: bytes | None, first: int | None) -> bytes:
        """A gzip member with one record: a response, or a revisit of record ``first``."""
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
        head = {
            "WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": f"<{_ID}{key}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]|^{}\\\"`") if url else None,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Block-Digest": f"sha1:{sha1(block)}",
            "WARC-Refers-To": None if first is None else f"<{_ID}{first}>",
            "WARC-Profile": None if first is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        }
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def _responses(rows: DataFrame, archive: Archive) -> DataFrame:
    """Every row as a full record, with what a revisit of it would need."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "payload"):
            out = []
            for key, url, text in zip(*(part[c].to_pylist() for c in ("id", "url", "payload"))):
                payload = (text or "").encode()
                digest = sha1(payload)
                member = archive.record(key, url, digest, len(payload), payload, None)
                out.append((key, url, digest, len(payload), len(member), member))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()))], ["id", "url", "digest", "size", "packed", "member"])

    return rows.mapInArrow(pack, "id long, url string, digest string, size long, packed long, member binary")


def _revisits(records: DataFrame, archive: Archive) -> DataFrame:
    """Revisit records of all rows whose payload another row with a smaller id holds."""
    shared = records.where(F.col("size") >= archive.least_shared)
    first = shared.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = shared.select("id", "url", "digest", "size").join(first.drop("last"), "digest").where("id > first")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("id", "url", "digest", "size", "first")))
            members = [archive.record(key, url, digest, size, None, first) for key, url, digest, size, first in rows]
            yield pa.record_batch([batch["id"], pa.array(map(len, members), pa.int64()), pa.array(members, pa.binary())], ["id", "packed", "member"])

    return again.mapInArrow(pack, "id long, packed long, member binary")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, which may have Hadoop's names for S3 and Azure."""
    if folder.startswith(("wasb:", "wasbs:")):
        folder = folder.replace("wasb", "abfs", 1).replace(".blob.", ".dfs.", 1)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _first_ids(sizes: DataFrame, file_bytes: int, folder: str) -> np.ndarray:
    """The first id of each file: one number a file, from running sums over ids and sizes."""
    ordered = sizes.repartitionByRange("id").select("id", "packed", F.spark_partition_id().alias("part"))
    ordered = stored(ordered, folder)  # the ranges are sampled anew whenever this is computed
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    totals = ordered.groupBy("part").agg(F.sum("packed").alias("total"))
    totals = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("id", "packed").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum("packed").over(within), F.lit(0)) + F.col("before")
    placed = ordered.join(F.broadcast(totals), "part").select("id", F.floor(at / file_bytes).alias("file"))
    files = placed.groupBy("file").agg(F.min("id").alias("id"))
    return np.array(sorted({r["id"] for r in files.collect()}), np.int64)


def write_archive(rows: DataFrame, folder: str, archive: Archive = Archive(), key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one record a row into ``folder`` (new) and return the manifest, which lies there too.

    A null payload is an empty one, and a null URL leaves out the record's target. ``key`` is a
    whole number that names the record; rows without one are an error, and of rows that share one,
    each gets a record unless it is a revisit. Other columns aren't read.
    """
    scratch = work_dir(rows.sparkSession, "warc")
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    rows = rows.withColumn("id", F.when(F.col("id").isNull(), F.raise_error(F.lit("a record has no id"))).otherwise(F.col("id")))
    records = stored(_responses(rows, archive), f"{scratch}/records", compression="none")
    revisits = stored(_revisits(records, archive), f"{scratch}/revisits", compression="none")
    final = records.select("id", "packed").join(revisits.select("id", F.col("packed").alias("short")).distinct(), "id", "left")
    starts = _first_ids(final.select("id", F.coalesce("short", "packed").alias("packed")), archive.file_bytes, f"{scratch}/sizes")

    @F.arrow_udf("long")
    def file_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.to_numpy(zero_copy_only=False), side="right") - 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(f"{base}/temporary")
        name, file, sink, count, last = "", None, None, 0, None

        def finished() -> pa.RecordBatch:
            size = sink.tell()
            sink.close()
            return pa.record_batch({"file": [file], "path": [name], "records": [count], "bytes": [size]})

        for batch in batches:
            for number, key, again, member in zip(*(batch[c] for c in ("file", "id", "again", "member"))):
                if number.as_py() != file:
                    if sink:
                        yield finished()
                    file, count, last = number.as_py(), 0, None
                    name = f"temporary/{file:08d}-{uuid.uuid4().hex}"
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                if again.as_py():
                    last = key.as_py()
                elif last == key.as_py():
                    continue  # its revisit record has just been written
                sink.write(member.as_buffer())
                count += 1
        if sink:
            yield finished()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for batch in batches:
            paths = []
            for number, name in zip(batch["file"].to_pylist(), batch["path"].to_pylist()):
                paths.append(f"{number:08d}.warc.gz")
                if store.get_file_info(f"{base}/{name}").type != fs.FileType.NotFound:  # else an earlier try moved it
                    store.move(f"{base}/{name}", f"{base}/{paths[-1]}")
            yield batch.set_column(1, "path", pa.array(paths, pa.string()))

    members = records.select("id", F.lit(False).alias("again"), "member").unionByName(revisits.select("id", F.lit(True).alias("again"), "member"))
    members = members.withColumn("file", file_of("id")).repartition("file").sortWithinPartitions("file", "id", F.desc("again"))
    written = stored(members.mapInArrow(write, _MANIFEST), f"{scratch}/written")
    return stored(written.mapInArrow(commit, _MANIFEST), f"{folder}/manifest")


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """Content of each gzip member of a file, one at a time."""
    data = source.read(_READ)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data or source.read(_READ)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _parsed(record: bytes, payloads: bool) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{sha1(block)}":
        raise ValueError(f"wrong digest in {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").removeprefix(_ID)) if name in fields else None
    full = fields["WARC-Type"] == "response"
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
        len(payload) if full else int(_fields(http)["Content-Length"]),
        sha1(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload if full and payloads else None,
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row a record of an archive that ``write_archive`` wrote, checked against its digests.

    Length and digest are those of the full payload, for revisits too; these have no payload, and
    neither has any record if ``payloads`` is false.
    """
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [field.split()[0] for field in _RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        batch_of = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{base}/{path}", compression=None) as source:
                    for record in _members(source):
                        rows.append(_parsed(record, payloads))
                        size += len(record) if payloads else 400
                        if size > 4 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.parquet(f"{folder}/manifest").select("path")
    return files.repartition(max(1, files.count())).mapInArrow(read, _RECORDS)  # one task a file
