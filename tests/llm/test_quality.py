"""Quality rules against plain-Python counts, and the verdict on clear cases."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from devpulse.llm.quality import quality
from tests.llm.cases import ODD_TEXTS, odd_rows, table, words


def counted(text):
    found = words(text)
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def measures(df):
    return df.select("doc_id", "text", quality(F.col("text")).alias("q")).select("doc_id", "text", "q.*").collect()


def test_counts_equal_plain_python(spark):
    line = "the same eight words come back again here #1\n"
    rows = measures(odd_rows(spark).union(table(spark, [(90, line * 3 + "a | b <c>"), (91, line + " \n\n" + line)])))
    assert len(rows) == len(ODD_TEXTS) + 3
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_bands_drop_repetitive_and_random_text_and_keep_prose(spark):
    rng = random.Random(1)
    parts = "the of and to in is was for that with as his on be at by had not are but from or have an they which one you were all her".split()
    prose = " ".join(rng.choice(parts) + rng.choice(["", "", rng.choice(parts)]) for _ in range(900))
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(400))
    stutter = " ".join(f"{i} hahahahahahahahahahahahahahahahahahahahahahahahahahaha" for i in range(300))
    kept = {r.doc_id: (r.base_failed, r.kept) for r in measures(table(spark, [(1, prose), (2, noise), (3, stutter)]))}
    assert kept == {1: (False, True), 2: (False, False), 3: (False, False)}


def test_scripts_are_judged_alike(spark):
    rng = random.Random(3)
    parts = "the of and to in is was for that with as his on be at by had not are but from or have an they which one you were all her".split()
    prose = " ".join(rng.choice(parts) + rng.choice(["", "", rng.choice(parts)]) for _ in range(4000))
    # The same made-up prose in Latin, Cyrillic and Devanagari letters.
    alphabets = [str.maketrans({chr(97 + i): chr(first + i) for i in range(26)}) for first in (97, 0x430, 0x915)]
    rows = measures(table(spark, [(10 * n + i, prose[:size].translate(letters)) for n, size in enumerate((700, 3000, 20_000)) for i, letters in enumerate(alphabets)]))
    assert all(r.kept for r in rows)
    ratio = {r.doc_id: r.ratio for r in rows}
    assert all(abs(ratio[i] / ratio[i - i % 10] - 1) < 0.05 for i in ratio)


def test_junk_at_the_end_is_judged(spark):
    rng = random.Random(2)
    parts = "the of and to in is was for that with as his on be at by had not are but from or have an they which one you were all her".split()
    prose = " ".join(rng.choice(parts) + rng.choice(["", "", rng.choice(parts)]) for _ in range(1800))
    noise = " ".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", k=60)) for _ in range(90))
    rows = {r.doc_id: r for r in measures(table(spark, [(1, prose[:8191]), (2, prose[:4096] + noise[:4095])]))}
    assert (rows[1].odd_chunks, rows[1].kept) == (0, True)
    assert (rows[2].odd_chunks, rows[2].kept) == (0.5, False)
    assert 1.4 < rows[2].ratio < 3.8  # the text as a whole looks like prose


def test_empty_table(spark):
    assert measures(table(spark, [])) == []
