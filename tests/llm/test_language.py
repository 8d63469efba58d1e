"""Language profiles: accuracy on texts not learned from, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from devpulse.llm import language
from devpulse.llm.language import Profiles
from devpulse.llm.queries import document_languages
from tests.llm.cases import odd_rows, table


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    held = document_languages(spark, mid_dir).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_vectors_of_texts_with_many_different_letters(monkeypatch):
    rng = np.random.default_rng(5)
    texts = pa.array(["".join(map(chr, rng.integers(0x4E00, 0x9FFF, 30))) for _ in range(300)] + ["", None, "a b"])
    whole = language.text_vectors(texts, 64)
    monkeypatch.setattr(language, "_TABLE", 5000)  # a few trigrams at a time
    assert np.array_equal(whole, language.text_vectors(texts, 64))


def test_odd_rows_and_no_labels(spark):
    learned = Profiles.learn(table(spark, [(1, "the cat and the dog"), (2, "le chat et le chien")]).withColumn(
        "lang", F.when(F.col("doc_id") == 1, "en").otherwise("fr")))
    found = odd_rows(spark).select("text", learned.predict(F.col("text")).alias("p")).collect()
    for text, p in found:
        letters = any(c.isalpha() for c in text or "")
        assert (p.lang == "und") == (not letters) and 0 <= p.score <= 1
    nothing = Profiles.learn(odd_rows(spark).withColumn("lang", F.lit(None).cast("string")))
    assert {r.p.lang for r in odd_rows(spark).select(nothing.predict(F.col("text")).alias("p")).collect()} == {"und"}
