"""Fill-in-the-middle samples: cuts against plain Python, and exact restoration."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from devpulse.llm.infilling import Infilling, UnitIndex, infilled, restored
from tests.llm.cases import LONG, ODD_TEXTS, odd_rows, table

TEXTS = [*[t for t in ODD_TEXTS if t], " two  words ", "😀é" * 5_000, "a\n" * 2_048, "a\n" * 2_049]


@pytest.mark.parametrize("words", [False, True])
def test_units_are_found(words):
    for text in TEXTS:
        units = re.findall(r"(?s)\A[\x20\x09-\x0d]+|[^\x20\x09-\x0d]+[\x20\x09-\x0d]*" if words else "(?s).", text)
        index = UnitIndex(text.encode(), words)
        assert index.n_units == len(units)
        for unit in {0, 1, len(units) // 3, len(units) - 1, len(units)} - {-1}:
            before = "".join(units[:unit])
            assert index.find(min(unit, len(units))) == (len(before.encode()), len(before))


def test_samples_restore_exactly(spark):
    rows = odd_rows(spark).union(table(spark, [(100 + i, t) for i, t in enumerate([*TEXTS, "has <S> in it", "<P", "S>"] * 9)]))
    samples = rows.select("doc_id", "text", infilled(F.col("text"), F.col("doc_id"), 7, Infilling(80, 50)).alias("s")).select("doc_id", "text", "s.*")
    found = samples.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = r.text or ""
        assert r.back == text and r.n_units == len(text)
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            parts = {"P": text[:a], "M": text[a:b], "S": text[b:]}
            assert r.output == "".join(f"<{p}>{parts[p]}" for p in ("PSM" if r.form == "psm" else "SPM"))


def test_shares_and_repetition(spark):
    rows = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = rows.select(infilled(F.col("text"), F.col("doc_id")).form.alias("form")).groupBy("form").count()
    count = {r["form"]: r["count"] for r in forms.collect()}
    assert abs(count["plain"] - 400) < 100 and abs(count["spm"] - 720) < 130
    same = table(spark, [(1, LONG), (1, LONG), (None, "x"), (None, "x")])
    assert same.select(infilled(F.col("text"), F.col("doc_id")).alias("s")).distinct().count() == 2
    assert table(spark, []).select(infilled(F.col("text"), F.col("doc_id"))).count() == 0
