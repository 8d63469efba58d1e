"""Removal of long passages that earlier documents hold too.

A window of ``width`` words goes if a document with a smaller id has the same window anywhere.
Hashing every window of every text would be costly, so only short anchors at the positions of a
difference cover are hashed: among any two positions, some common shift takes both to positions
of the cover, so equal windows always share an anchor there. Shared anchors are then extended.
Runs of anchors that follow one earlier document prove the windows within them; the few windows
left near shared anchors are hashed and compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.steps import stored
from devpulse.llm.words import Words, blocks, split_words
from devpulse.session import work_dir

# Differences of these positions give every number modulo the period.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_COVERED = np.isin(np.arange(PERIOD), COVER)
_STAGED = "doc_id long, text string, n_words long, n_removed long, sure array<int>, at array<int>, a array<long>, b array<long>"


@dataclass(frozen=True)
class Passages:
    """``width`` words make a passage; anchors have ``width - 30``."""

    width: int = 50

    @property
    def anchor(self) -> int:
        return self.width - PERIOD + 1


def _anchors(docs: DataFrame, passages: Passages) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = split_words(part["text"])
            begin, key = words.windows(passages.anchor)
            text = words.text[begin]
            at = begin - words.first[text]
            keep = _COVERED[at % PERIOD] & (np.diff(words.first)[text] >= passages.width)
            ids = part["doc_id"].to_numpy()[text[keep]]
            yield pa.record_batch({"key": key[keep].view(np.int64), "doc_id": ids, "at": at[keep].astype(np.int32)})

    return docs.where("doc_id is not null").mapInArrow(run, "key long, doc_id long, at int")


def _covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges [begin, end)."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, end, -1)
    return np.cumsum(edge)[:-1] > 0


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the row of each."""
    column = pa.array(column)
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten(), np.repeat(np.arange(len(column)), counts)


def _without(words: Words, gone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts of the words that aren't gone, joined by single spaces; and how many are gone."""
    kept = np.flatnonzero(~gone)
    length = words.end[kept] - words.start[kept] + 1
    offset = np.concatenate(([0], np.cumsum(length)))
    place = np.arange(offset[-1]) + np.repeat(words.start[kept] - offset[:-1], length)
    data = np.append(words.data, 32).astype(np.uint8)[place]
    data[offset[1:] - 1] = 32
    bounds = np.searchsorted(kept, words.first)
    counts = np.diff(bounds)
    cut = offset[bounds]
    if len(data):  # without the space after each text's last word
        last = np.ones(len(data), bool)
        last[cut[1:][counts > 0] - 1] = False
        data = data[last]
    cut = cut - np.concatenate(([0], np.cumsum(counts > 0)))
    texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(cut.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return texts.cast(pa.string()), np.diff(words.first) - counts


def _extended(part: pa.RecordBatch, passages: Passages) -> pa.RecordBatch:
    """Judge windows by runs of shared anchors; hash those that the runs leave open."""
    width = passages.width
    words = split_words(part["text"])
    size, lengths = len(words.start), np.diff(words.first)
    hits, row = _flat(part["hits"])
    at, first_doc, first_at = (hits.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
    inside = at + passages.anchor <= lengths[row]
    place = (at + words.first[row])[inside]
    order = np.argsort(place, kind="stable")
    place, at, row, first_doc, first_at = place[order], *(x[inside][order] for x in (at, row, first_doc, first_at))
    own = part["doc_id"].fill_null(0).to_numpy()[row]
    follows = (np.diff(row) == 0) & (np.diff(first_doc) == 0) & (np.diff(first_at - at) == 0) & (np.diff(at) <= passages.anchor)
    opens = np.flatnonzero(np.concatenate(([True], ~follows))[: len(place)])
    closes = np.append(opens[1:], len(place)) - 1 if len(place) else opens
    run_from, run_to = place[opens], place[closes] + passages.anchor - width + 1
    proven = (first_doc[opens] < own[opens]) & (run_to > run_from)
    sure = _covered(run_from[proven], run_to[proven], size)
    begin = np.maximum(place - PERIOD + 1, words.first[row])
    end = np.minimum(place + 1, words.first[row + 1] - width + 1)
    left = np.flatnonzero(_covered(begin, np.maximum(begin, end), size) & ~sure)
    open_counts = np.bincount(words.text[left], minlength=len(lengths)).astype(np.int64)
    done = open_counts == 0
    gone = _covered(np.flatnonzero(sure), np.flatnonzero(sure) + width, size)
    texts, removed = _without(words, gone)
    # Texts with open windows stay whole until these are decided.
    texts = pa.array(np.where(done, texts.to_numpy(zero_copy_only=False), part["text"].to_numpy(zero_copy_only=False)), pa.string())
    starts = np.flatnonzero(sure & ~done[words.text])
    return pa.record_batch(
        [
            part["doc_id"], texts, pa.array(lengths), pa.array(removed),
            _lists((starts - words.first[words.text[starts]]).astype(np.int32), np.bincount(words.text[starts], minlength=len(lengths))),
            _lists((left - words.first[words.text[left]]).astype(np.int32), open_counts),
            _lists(words.spans(left, left + width).view(np.int64), open_counts),
            _lists(words.spans(left, left + width, salt=1).view(np.int64), open_counts),
        ],
        ["doc_id", "text", "n_words", "n_removed", "sure", "at", "a", "b"],
    )


def _cut(part: pa.RecordBatch, passages: Passages) -> pa.RecordBatch:
    """Remove the words of all windows that are sure or found."""
    words = split_words(part["text"])
    starts = []
    for name in ("sure", "found"):
        at, row = _flat(part[name])
        starts.append(at.to_numpy(zero_copy_only=False) + words.first[row])
    begin = np.concatenate(starts).astype(np.int64)
    texts, removed = _without(words, _covered(begin, begin + passages.width, len(words.start)))
    return pa.record_batch([part["doc_id"], texts, part["n_words"], pa.array(removed)], ["doc_id", "text", "n_words", "n_removed"])


def _mapped(rows: DataFrame, function, passages: Passages, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            yield function(part, passages)

    return rows.mapInArrow(run, schema)


def without_repeats(docs: DataFrame, passages: Passages = Passages()) -> DataFrame:
    """Texts without the passages that documents with smaller ids hold too.

    Returns doc_id, text (the kept words, joined by single spaces), n_words (before) and
    n_removed. Windows are judged on the input, not on what is left, and the first document keeps
    its copy. A null text has no words. Rows that share a doc_id must be copies, and get the same
    result; rows without one keep all words. Other columns aren't read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = _anchors(docs, passages).repartition("key")  # dealt once, for both uses below
    first = anchors.groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.min_by("at", "doc_id").alias("first_at"), F.max("doc_id").alias("last_doc")
    )
    shared = anchors.join(first.where("first_doc < last_doc").drop("last_doc"), "key")
    hits = shared.groupBy("doc_id").agg(F.collect_list(F.struct("at", "first_doc", "first_at")).alias("hits"))
    folder = work_dir(spark, "passages")
    hits = stored(hits, f"{folder}/hits")
    staged = stored(_mapped(docs.join(hits, "doc_id", "left"), _extended, passages, _STAGED), f"{folder}/extended")
    zipped = F.explode(F.arrays_zip("at", "a", "b")).alias("w")
    windows = staged.where(F.size("at") > 0).select("doc_id", zipped).select("doc_id", "w.*").repartition("a", "b")
    earliest = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    again = windows.join(earliest.where("first_doc < last_doc"), ["a", "b"]).where("doc_id > first_doc")
    found = stored(again.groupBy("doc_id").agg(F.collect_list("at").alias("found")), f"{folder}/found")
    open_docs = staged.where(F.size("at") > 0).select("doc_id", "text", "n_words", "sure").join(found, "doc_id", "left")
    columns = ["doc_id", "text", "n_words", "n_removed"]
    cut = _mapped(open_docs, _cut, passages, "doc_id long, text string, n_words long, n_removed long")
    return staged.where(F.size("at") == 0).select(columns).unionByName(cut)
