"""Prepare a text corpus for training, stage by stage.

Each stage gets what the one before kept, with the columns of ``documents``. Junk goes first, so
that later stages have less to do; then near duplicates, texts that hold benchmark items, and
personal data. The last stage turns the texts into tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import bpe, decontamination, privacy, quality, similarity
from devpulse.llm.steps import stored
from devpulse.session import work_dir
from devpulse.sources.lake import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules reject."""
    judged = docs.select(F.struct("*").alias("doc"), quality.quality(F.col("text")).alias("quality"))
    return judged.where("quality.kept").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = similarity.near_duplicates(docs).where("component_id < doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in brackets in place of personal data."""
    found = privacy.with_spans(docs.select(F.struct("*").alias("doc"), "text"), privacy.SecretFinder.learn(docs))
    masked = found.select("doc", privacy.masked(F.col("text"), F.col("private_spans")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("t")).select("doc_id", "t.ids", "t.decoded")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_private_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; each stage's result is written and reread."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
