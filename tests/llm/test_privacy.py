"""Personal data: places equal those of plain regular expressions; secrets by labelers that vote."""

from __future__ import annotations

import re
import time
from random import Random

from pyspark.sql import functions as F

from devpulse.llm import privacy
from devpulse.llm.privacy import SPAN, SecretFinder, _apart, agreed, masked, with_spans
from tests.llm.cases import odd_rows, table


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits(text)))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
# All made up for the test.
TEXTS = [
    "a@b.com_x@d.org x@y..z @a.b a@b é😀 q@r.st", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255", "4111 1111-1111 1111 4111111111111112",
    "+1 (988) 555-2485, +12 +1234567890123456 ++49-30-1234567)", "1" * 30_000, "1.1." * 4_000, "a@b" + ".c" * 9_000, "+1" + "-" * 3_000,
]


def test_pattern_spans(spark):
    docs = odd_rows(spark).union(table(spark, list(enumerate(TEXTS, 50))))
    for r in with_spans(docs, SecretFinder()).collect():
        wanted = [(k, m.start(), m.end()) for k, (p, valid) in KINDS.items() for m in re.finditer(p, r.text or "") if valid(m[0])]
        assert [tuple(s) for s in r.pattern_spans] == wanted == [tuple(s) for s in r.private_spans]


def test_time_grows_with_the_number_of_matches(spark):
    seconds = []
    for n in (20_000, 200_000):
        docs = table(spark, [(1, " x ".join(str(i % 90 + 10) for i in range(n)))])
        with_spans(docs, SecretFinder()).select("pattern_spans").collect()
        begin = time.perf_counter()
        found = with_spans(docs, SecretFinder()).select("pattern_spans").collect()
        seconds.append(time.perf_counter() - begin)
        assert found[0][0] == []
    assert seconds[1] < 30 * seconds[0] + 1  # the square would be 100 times


def test_masks_and_overlaps_against_plain_python(spark):
    random = Random(3)
    rows = []
    for i in range(60):
        text = "".join(random.choice("aé😀\n b") for _ in range(random.choice([0, 30, 5000, 13_000])))
        spans = lambda kind, n: [(kind, a, min(len(text), a + random.randrange(1, 9))) for a in (random.randrange(len(text)) for _ in range(n if text else 0))]
        rows.append((i, text, spans("card", random.choice([0, 3, 40])), spans("secret", random.choice([0, 3, 40]))))
    docs = spark.createDataFrame(rows, f"id int, text string, patterns {SPAN}, secrets {SPAN}")
    found = docs.select("id", _apart(F.col("secrets"), F.col("patterns")).alias("apart"), masked(F.col("text"), F.concat("patterns", "secrets")).alias("masked"))
    for r in found.collect():
        _, text, patterns, secrets = rows[r.id]
        assert sorted(map(tuple, r.apart)) == sorted(a for a in secrets if not any(a[1] < b[2] and b[1] < a[2] for b in patterns))
        wanted, done = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in patterns + secrets):
            if end > done:
                wanted += [text[done:start], f"[{kind.upper()}]"]
                done = end
        assert r.masked == "".join(wanted) + text[done:]


def test_many_spans_are_masked_in_time(spark):
    seconds = []
    for n in (5_000, 50_000):
        docs = with_spans(table(spark, [(1, " ".join(f"a{i}@mail.test" for i in range(n)))]), SecretFinder())
        begin = time.perf_counter()
        assert docs.select(masked(F.col("text"), F.col("private_spans"))).first()[0] == " ".join(["[EMAIL]"] * n)
        seconds.append(time.perf_counter() - begin)
    assert seconds[1] < 30 * seconds[0] + 1  # the square would be 100 times


def test_secrets_are_learned_without_labels_and_masked(spark):
    secret = [(i, f"please keep token = \"{i:08x}9f3b1c7e5a2d{i * 31:08x}\" safe") for i in range(40)]
    plain = [(100 + i, f"see chapter 1{i:02d}2024 and build-{i}/release.txt for it") for i in range(40)]
    docs = table(spark, secret + plain)
    found = with_spans(docs, SecretFinder.learn(docs)).withColumn("masked", masked(F.col("text"), F.col("private_spans"))).collect()
    for r in found:
        assert r.masked == ('please keep token = "[SECRET]" safe' if r.doc_id < 100 else r.text)


def test_secrets_without_digits_and_in_groups(spark):
    # All made up for the test.
    private = ["password: correct-horse-battery", "IBAN DE89 3704 0044 0532 0130 00", "tel: 555 123 4567", "token = \"{0:08x}9f3b1c7e5a2d{0:08x}\""]
    plain = ["see chapter 1{0:02d}2024 there", "page 12 13 of it", "on 2024-01-15 or so", "take build-{0}/release.txt now", "the year 2019 2020 then"]
    docs = table(spark, [(i, f"Well, {(private + plain)[i % 9].format(i)} .") for i in range(900)])
    for r in with_spans(docs, SecretFinder.learn(docs)).collect():
        found = [r.text[s.start:s.end] for s in r.private_spans]
        wanted = ["correct-horse-battery", "DE89 3704 0044 0532 0130 00", "555 123 4567", r.text.split('"')[1] if '"' in r.text else ""]
        assert found == (wanted[r.doc_id % 9:][:1] if r.doc_id % 9 < 4 else []), r.text


def test_labelers_that_agree_gain_trust():
    truth = agreed({(1, 1, -1): 40, (-1, -1, 1): 45, (-1, -1, -1): 40, (1, 1, 1): 35})
    assert truth[1, 1, -1] > 0.9 and truth[-1, -1, 1] < 0.1
    assert agreed({}) == {}


def test_all_texts_count_for_trust(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(privacy, "agreed", lambda patterns: seen.append(sum(patterns.values())) or {})
    SecretFinder.learn(table(spark, [(i, f"see build-{i:05d}x there") for i in range(300)]), most=30)
    assert seen == [300]


def test_empty_table(spark):
    assert SecretFinder.learn(table(spark, [])) == SecretFinder()
