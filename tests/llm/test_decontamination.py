"""Benchmark items are found word for word and with other numbers, names and units."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from devpulse.llm.decontamination import Match, find_items
from tests.llm.cases import odd_rows, table

ITEM = "If Anna buys 12 apples for 3 dollars and sells 5 apples to Bob how much does Anna keep at the end of day?"
CHANGED = "If Carl buys 40 apples for 9 euros and sells 8 apples to Dora how much does Carl keep at the end of day?"


@pytest.mark.parametrize("match", [Match(), Match(broadcast_bytes=0)])
def test_items_in_documents(spark, match):
    docs = table(spark, [
        (1, f"Some words before. {ITEM} And after."), (2, f"x {CHANGED}"), (3, f"x {CHANGED.replace('Carl keep', 'Eve keep')}"),
        (4, "An apple a day keeps nobody away, they say."), (5, ITEM.upper()), (5, ITEM.upper()), (None, ITEM), (6, f"{ITEM}\n" * 3),
    ]).union(odd_rows(spark).withColumn("doc_id", F.col("doc_id") + 100))
    items = table(spark, [(7, ITEM), (7, ITEM), (8, "too short here"), (9, None), (None, "q")], "item_id")
    # Document 3 names two people where the item has one.
    assert sorted((r.doc_id, r.item_id) for r in find_items(docs, items, match).collect()) == [(1, 7), (2, 7), (5, 7), (6, 7)]


def found(spark, docs, items):
    rows = find_items(table(spark, list(enumerate(docs))), table(spark, list(enumerate(items)), "item_id")).collect()
    return sorted((r.doc_id, r.item_id) for r in rows)


def test_names_that_open_sentences_and_lines(spark):
    story = "Tom has 3 apples. Tom buys 4 more apples. Tom eats 2 apples. How many apples are left?"
    short = "What is the capital of France?"
    docs = [story.replace("Tom", "Anna"), f"Question 12\n{short}", f"(b) {short}", "Paris is the capital of Italy.", f"so {short.lower()}"]
    assert found(spark, docs, [story, short]) == [(0, 0), (1, 1), (2, 1), (4, 1)]


def test_number_words_accents_and_marks(spark):
    item = "Then Élodie gives three apples to her brother and keeps seven apples for the long way home today."
    docs = [
        item.replace("three", "nine").replace("seven", "12"), item.replace("Élodie", "Émile"), item.replace("apples", "apples,").replace("brother", "(brother)"),
        item.replace("apples", "very green pears").replace("home", "back"),
    ]
    assert found(spark, docs, [item]) == [(0, 0), (1, 0), (2, 0)]


def test_short_items_and_series_word_for_word(spark):
    items = ["Sort 9 3 7 1 8 2 5", "Who wrote Moby Dick?", "4 8 15 16 23", "Anna Bob Carl Dora Eve Finn Gus"]
    docs = [f"Before it. {item} And after." for item in items] + ["Sort 9 3 6 2 8 2 5", "Who wrote Jane Eyre?", "4 8 15 17 23"]
    assert found(spark, docs, items) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_passage_of_a_long_item(spark):
    item = [f"{a}{b}" for a in "bdfgklmnprstvz" for b in "aeiou bo du ki lo me na po ra su te vi wa ze".split()]
    docs = [" ".join(["x", *item[20:20 + n], "y"]) for n in (140, 13, 12)]
    assert found(spark, docs, [" ".join(item)]) == [(0, 0), (1, 0)]


def test_empty_tables(spark):
    none, one = table(spark, []), table(spark, [(1, ITEM)])
    assert find_items(one, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert find_items(none, one.withColumnRenamed("doc_id", "item_id")).count() == 0
