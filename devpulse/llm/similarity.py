"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams with PartEnum signatures.

Two similar sets differ in few elements. Their domain is cut into more cells than that, by hash,
so some cells hold the same elements in both; a signature is a cell with its elements. Sets are
compared within bands of sizes, as the number of cells depends on it. More cells than needed
leave some signatures to spare, and each text leaves out its most common ones, which stem from
passages that many texts share. What is left brings all similar sets together; true similarity
is then computed from the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devpulse.llm.components import components
from devpulse.llm.steps import stored
from devpulse.llm.words import ROW_BITS, blocks, mix, split_words
from devpulse.session import work_dir

SKETCH_WORDS = 8


@dataclass(frozen=True)
class Near:
    """Sets of ``width``-word shingles whose Jaccard similarity is ``percent`` or more are linked."""

    width: int = 5
    percent: int = 80

    def differing(self, sizes: np.ndarray) -> np.ndarray:
        """Most elements in which two linked sets differ, from the sum of their sizes."""
        return np.asarray(sizes) * (100 - self.percent) // (100 + self.percent)

    def cells(self, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells for sets smaller than ``limit``, and how many signatures may go by frequency."""
        most = self.differing(2 * (limit - 1))
        return most + 1 + most // 5, most // 10


def _tagged_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Distinct shingle hashes of each text, below the number of their text, in order.

    A text with fewer words than a shingle has one of all its words; one without words has none.
    """
    words = split_words(texts, lower=True)
    begin, key = words.windows(width)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    key = np.concatenate((key, words.spans(words.first[short], words.first[short + 1])))
    text = np.concatenate((words.text[begin], short)).astype(np.uint64)
    tagged = np.sort((text << np.uint64(64 - ROW_BITS)) | (key >> np.uint64(ROW_BITS)))
    return tagged[np.diff(tagged, prepend=~tagged[:1]) != 0]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the number of the text of each."""
    tagged = _tagged_shingles(texts, width)
    return tagged << np.uint64(ROW_BITS), (tagged >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], np.diff(groups) != 0))) if len(groups) else np.zeros(0, np.int64)


def _set_ids(key: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit number for each text's set."""
    ids = np.zeros(rows, np.uint64)
    starts = _starts(text)
    if len(starts):
        ids[text[starts]] = np.add.reduceat(mix(key ^ np.uint64(0x5851F42D4C957F2D)), starts)
    return ids.view(np.int64)


def _sketches(key: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """A row of ``SKETCH_WORDS`` 64-bit numbers for each text's set.

    Each element flips one bit. So the sketches of two sets differ in no more bits than the sets
    do in elements.
    """
    bits = 64 * SKETCH_WORDS
    bit = (mix(key ^ np.uint64(0x94D049BB133111EB)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(text * bits + bit, minlength=rows * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(rows, SKETCH_WORDS)


def _sets(docs: DataFrame, near: Near) -> DataFrame:
    """Set size, set id and sketch of each document; the id is null for an empty set."""
    words = [f"sketch_{i}" for i in range(SKETCH_WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            key, text = shingle_sets(part["text"], near.width)
            sizes = np.bincount(text, minlength=part.num_rows)
            ids = pa.array(_set_ids(key, text, part.num_rows), mask=sizes == 0)
            sketches = [pa.array(word) for word in _sketches(key, text, part.num_rows).T]
            yield pa.record_batch([part["doc_id"], pa.array(sizes), ids, *sketches], ["doc_id", "n_shingles", "set", *words])

    return docs.mapInArrow(run, ", ".join(f"{name} long" for name in ("doc_id", "n_shingles", "set", *words)))


def _sketches_fit(a: str, b: str, near: Near) -> Column:
    """False only for sets that differ in more elements than linked ones may."""
    apart = reduce(add, (F.bit_count(F.col(f"{a}.sketch_{i}").bitwiseXOR(F.col(f"{b}.sketch_{i}"))) for i in range(SKETCH_WORDS)))
    return (100 + near.percent) * apart <= (100 - near.percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _signatures(docs: DataFrame, near: Near) -> DataFrame:
    """Signatures of each set: its id, the signature, the band, and how many more may go."""
    def banded(key: np.ndarray, text: np.ndarray, sizes: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, ...]:
        limit = np.left_shift(1, band)
        cells, common = near.cells(limit)
        most = near.differing(sizes + np.minimum(sizes * 100 // near.percent, limit - 1))
        cell = (mix(key ^ np.uint64(0x2545F4914F6CDD1D)) % cells[text].astype(np.uint64)).astype(np.int64)
        cells = np.where(sizes > 0, cells, 0)
        first = np.cumsum(cells) - cells
        content = np.zeros(cells.sum(), np.uint64)
        np.add.at(content, first[text] + cell, mix(key))
        held = np.bincount(first[text] + cell, minlength=len(content)) > 0
        text = np.repeat(np.arange(len(sizes)), cells)
        cell = np.arange(len(content)) - first[text]
        empty = cells - np.bincount(text[held], minlength=len(sizes))
        # Signatures that two linked sets surely share. If empty cells may be all that they do
        # share, these count too and nothing is left out.
        shared = cells - most - empty
        held |= (shared <= 0)[text]
        text, cell, content = text[held], cell[held], content[held]
        signature = mix(content + mix((cell * 64 + band[text]).astype(np.uint64)))
        spare = np.maximum(shared - 1, 0)
        later = np.minimum(spare, common)
        order = np.lexsort((signature, text))
        text, signature = text[order], signature[order]
        starts = _starts(text)
        counts = np.diff(np.append(starts, len(text)))
        rank = np.arange(len(text)) - np.repeat(starts, counts)
        keep = rank < (np.repeat(counts, counts) - (spare - later)[text])
        return text[keep], signature[keep], later

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            key, text = shingle_sets(part["text"], near.width)
            if not len(key):
                continue
            sizes = np.bincount(text, minlength=part.num_rows)
            ids = _set_ids(key, text, part.num_rows)
            band = np.frexp(sizes.astype(float))[1].astype(np.int64)  # sizes below 2**band
            largest = np.frexp((sizes * 100 // near.percent).astype(float))[1]
            for step in (0, 1):  # a larger partner may lie in the next band
                mine = (largest >= band + step)[text]
                if mine.any():
                    row, signature, later = banded(key[mine], text[mine], np.where(largest >= band + step, sizes, 0), band + step)
                    yield pa.record_batch({"signature": signature.view(np.int64), "set": ids[row], "more": ((band[row] + step) << 32) + later[row]})

    return docs.mapInArrow(run, "signature long, set long, more long")


def _compared(pairs: DataFrame, texts: DataFrame, near: Near) -> DataFrame:
    """The distance of each pair of sets, by their whole texts, and whether it makes a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wide in batches:
            for half in blocks([wide], "text_a"):
                for part in blocks([half], "text_b"):
                    tagged = np.sort(np.concatenate([_tagged_shingles(part[c], near.width) for c in ("text_a", "text_b")]))
                    row = (tagged >> np.uint64(64 - ROW_BITS)).astype(np.int64)
                    both = np.bincount(row[1:][np.diff(tagged) == 0], minlength=part.num_rows)
                    either = np.bincount(row, minlength=part.num_rows) - both
                    columns = [part["a"], part["b"], pa.array(1 - both / either), pa.array(100 * both >= near.percent * either)]
                    yield pa.record_batch(columns, ["a", "b", "distance", "linked"])

    side = lambda name: texts.select(F.col("set").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long, distance double, linked boolean")


def _apart(members: DataFrame) -> DataFrame:
    """Members of the signatures that several components share."""
    ends = members.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low < high").select("signature"), "signature")


def near_duplicates(docs: DataFrame, near: Near = Near()) -> DataFrame:
    """Groups of documents connected by links: doc_id, n_shingles and component_id.

    Words are lower-cased (A-Z). ``component_id`` is the smallest doc_id reachable by links. A
    document without words, or with a null text, is linked with nothing. Rows that share a doc_id
    must be copies; each gets a row. Other columns aren't read. Texts with equal sets count as one
    until the end, so exact copies cost no comparison.
    """
    folder = work_dir(docs.sparkSession, "near")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows, f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = keep(_sets(docs, near), "sets")
    signatures = _signatures(docs, near)
    common = signatures.groupBy("signature").agg(F.count("*").alias("n"), F.min("set").alias("low"), F.max("set").alias("high"))
    common = common.where("low < high").select("signature", "n")
    members = keep(signatures.join(common, "signature").distinct(), "members")

    # Each set leaves out its most common signatures, as many as it can spare.
    rank = F.row_number().over(Window.partitionBy("set", "more").orderBy(F.desc("n"), "signature"))
    rare = members.withColumn("rank", rank).where(F.col("rank") > F.col("more") % (1 << 32)).select("signature", "set")
    # Sets amid many similar ones hold more common signatures than those at the edges.
    scores = members.groupBy("set").agg(F.sum("n").alias("score"))
    rare = keep(_apart(rare.withColumn("component", F.col("set"))).drop("component").join(scores, "set"), "rare")

    one_each = sets.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    wanted = one_each.join(rare.select("set").distinct(), "set", "left_semi")
    texts = keep(docs.join(wanted, "doc_id").dropDuplicates(["set"]), "texts")

    # The most central set heads each signature, and each set is compared with the head of most of
    # its signatures. That connects most groups, however large, with one pair for each set.
    heads = rare.groupBy("signature").agg(F.max_by("set", F.struct("score", "set")).alias("head"))
    votes = rare.join(heads, "signature").where("set != head").groupBy("set", "head").count()
    best = votes.groupBy("set").agg(F.max_by("head", F.struct("count", "head")).alias("head")).toDF("a", "b")
    first = keep(_compared(best, texts, near), "first")
    known = keep(components(first.where("linked").select("a", "b")), "known")
    joined = rare.join(known.withColumnRenamed("node", "set"), "set", "left")
    apart = _apart(joined.select("signature", "set", F.coalesce("component", "set").alias("component")))

    # Then all sets that share a signature and aren't connected yet, but for those that can't be
    # similar: by their sizes or sketches, or as their distances to the same third set differ too much.
    sketch = [F.first(name).alias(name) for name in sets.columns if name.startswith("sketch_")]
    sizes = sets.where("set is not null").groupBy("set").agg(F.first("n_shingles").alias("size"), *sketch)
    distances = first.select(F.col("a").alias("set"), F.col("b").alias("head"), "distance")
    apart = keep(apart.join(sizes, "set").join(distances, "set", "left"), "apart")
    a, b = apart.alias("a"), apart.alias("b")
    possible = (
        (F.col("a.component") < F.col("b.component"))
        & (100 * F.least("a.size", "b.size") >= near.percent * F.greatest("a.size", "b.size"))
        & _sketches_fit("a", "b", near)
        & ~F.coalesce((F.col("a.head") == F.col("b.set")) | (F.col("b.head") == F.col("a.set")), F.lit(False))
        & ~F.coalesce(
            (F.col("a.head") == F.col("b.head"))
            & (F.abs(F.col("a.distance") - F.col("b.distance")) > 1 - near.percent / 100 + 1e-9),
            F.lit(False),
        )
    )
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & possible)
    pairs = pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
    # Chains of known links become stars, which leaves less to connect.
    star = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = star.unionByName(_compared(pairs, texts, near).where("linked").select("a", "b"))

    grouped = sets.join(components(links).withColumnRenamed("node", "set"), "set", "left")
    grouped = keep(grouped.select("doc_id", "n_shingles", F.coalesce("component", "set").alias("component")), "grouped")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
