"""Odd rows that every corpus operator must take, made up for the tests."""

from __future__ import annotations

import re

SPACE = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(30_000))
ODD_TEXTS = [None, "", " \n\t ", "a", "Été ß 😀 ı", "one two three", "one two three", LONG, LONG + " end", "x" * 70_000, "\x00 \x0b y"]


def words(text: str | None) -> list[str]:
    return re.findall(SPACE, text or "")


def table(spark, rows, name="doc_id", text="text"):
    """Rows of (id, text), with extra columns named like ones the operators make."""
    wide = [(i, t, "clash", 1) for i, t in rows]
    return spark.createDataFrame(wide, f"{name} long, {text} string, key string, n_words int")


def odd_rows(spark):
    return table(spark, list(enumerate(ODD_TEXTS)) + [(1, "")])
