"""Repeated passages and near duplicates against brute force on small random texts."""

from __future__ import annotations

import random

import pytest

from devpulse.llm.components import components
from devpulse.llm.similarity import Near, near_duplicates
from devpulse.llm.substrings import COVER, PERIOD, without_repeats
from tests.llm.cases import ODD_TEXTS, odd_rows, table, words


def mixed_texts(seed, letters, sizes):
    """Texts glued from parts of a few originals, so that all kinds of overlap occur."""
    rng = random.Random(seed)
    originals = [[rng.choice(letters) for _ in range(rng.choice(sizes))] for _ in range(6)]
    texts = []
    for i in range(90):
        found = []
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(originals)
            at = rng.randint(0, len(part) // 4)
            found += part[at:at + rng.randint(1, len(part))]
        if found and rng.random() < 0.4:
            found[rng.randrange(len(found))] = f"new{i}"
        texts.append(rng.choice([" ", "\n", " \t"]).join(found))
    return texts


def brute_passages(docs, width=50):
    first = {}
    for i, text in sorted(docs.items()):
        for k in range(len(words(text)) - width + 1):
            first.setdefault(tuple(words(text)[k:k + width]), i)
    result = {}
    for i, text in docs.items():
        found = words(text)
        gone = {k + j for k in range(len(found) - width + 1) if first[tuple(found[k:k + width])] < i for j in range(width)}
        result[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return result


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages(spark):
    docs = dict(enumerate(mixed_texts(1, "ab", [80, 200]) + [None, "", "a " * 120]))
    found = without_repeats(table(spark, list(docs.items()) + [(3, docs[3])])).collect()
    assert len(found) == len(docs) + 1
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_passages(docs)


def test_passages_of_odd_rows(spark):
    found = {r.doc_id: (r.n_words, r.n_removed) for r in without_repeats(odd_rows(spark)).collect()}
    assert found[7] == (60_000, 0) and found[8] == (60_001, 60_000) and found[0] == (0, 0)
    assert without_repeats(table(spark, [])).count() == 0
    assert without_repeats(table(spark, [(None, "a b"), (None, "a b")])).count() == 2


def brute_groups(docs, near):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets, group = {}, {i: i for i in docs}
    for i, text in docs.items():
        found = words((text or "").translate(fold))
        shingles = {tuple(found[k:k + near.width]) for k in range(len(found) - near.width + 1)}
        sets[i] = shingles or ({tuple(found)} if found else set())
    for i in docs:
        for j in docs:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= near.percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}


@pytest.mark.parametrize("near", [Near(), Near(4, 85), Near(1, 50)])
def test_groups(spark, near):
    texts = mixed_texts(2, [f"w{i}" for i in range(900)], [4, 9, 30, 120]) + ["One two THREE", "one two three", *ODD_TEXTS[:3]]
    docs = dict(enumerate(texts))
    found = near_duplicates(table(spark, list(docs.items())), near).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(docs, near)


def test_groups_of_odd_rows(spark):
    found = {r.doc_id: r.component_id for r in near_duplicates(odd_rows(spark)).collect()}
    assert (found[6], found[8], found[0], found[1]) == (5, 7, 0, 1)
    assert near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(70, 60), (60, 60), (80, 80)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {60: 60, 70: 60}
