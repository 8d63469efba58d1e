"""Corpus jobs over a folder of tables: each applies one operator to every row of its table.

The folder holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text), each as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (
    additive, bpe, conversations, decontamination, extraction, infilling, language, privacy, quality, similarity, substrings, urls, warc,
)
from devpulse.session import work_dir
from devpulse.sources.lake import read_table


def _held_out() -> Column:
    """A fifth of the documents, which nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Junk measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").withColumn("held_out", _held_out())
    profiles = language.Profiles.learn(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", profiles.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    codec = bpe.Codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = read_table(spark, root, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("t"))
    return encoded.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        "t.ids_sha256",
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL by the crawl's rules and the classifier they train."""
    return urls.filter_urls(read_table(spark, root, "pages"), URL_RULES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", extraction.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items; documents without any have no row."""
    return decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and places as kind:start:end."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = privacy.with_spans(docs, privacy.SecretFinder.learn(docs))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in privacy.PATTERNS],
        F.sha2(places(F.col("pattern_spans")), 256).alias("base_sha256"),
        places(F.col("private_spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, root: str, file_bytes: int = 64 << 20) -> DataFrame:
    """Write all pages into a new WARC archive in the shared work folder, and list its records."""
    folder = work_dir(spark, "archive")
    warc.write_archive(read_table(spark, root, "pages"), folder, warc.Archive(file_bytes))
    return warc.read_archive(spark, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeat long passages of earlier ones, and what is left."""
    kept = substrings.without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document: 4-word shingles, similarity 0.85 or more."""
    return similarity.near_duplicates(read_table(spark, root, "documents"), similarity.Near(width=4, percent=85))


def _id_list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids in decimal, parted by commas; a node's rows follow one another."""
    node, digest = None, None
    for batch in batches:
        found = []
        for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if node != (a, b):
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(b"%d" % conv)
            else:
                digest.update(b",%d" % conv)
        yield pa.record_batch([pa.array(c) for c in zip(*found)] or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string())], ["a", "b", "ends_sha256"])
    if node:
        yield pa.record_batch([[node[0]], [node[1]], [digest.hexdigest()]], ["a", "b", "ends_sha256"])


def conversation_prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations, with a digest of the conversations that end at each.

    The ids of a node are read in order, one by one, so any number can end there.
    """
    nodes, ends = conversations.prefix_trie(turns, ids)
    listed = ends.select("node.*", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    digests = listed.mapInArrow(_id_list_digests, "a long, b long, ends_sha256 string")
    digests = digests.select(F.struct("a", "b").alias("node"), "ends_sha256")
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return nodes.join(digests, "node", "left").select(*[c for c in nodes.columns if c != "node"], digest)


def infilling_samples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the sample and of the text restored from it."""
    docs = read_table(spark, root, "documents")
    samples = docs.select("doc_id", infilling.infilled(F.col("text"), F.col("doc_id")).alias("s")).select("doc_id", "s.*")
    return samples.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and verdict of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = additive.QualityClassifier.learn(docs, read_table(spark, root, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
