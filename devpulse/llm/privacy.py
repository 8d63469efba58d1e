"""Personal data and secrets in texts, by patterns and by labelers that vote.

Emails, IP addresses, card and phone numbers follow fixed patterns. For other private strings
(keys, passwords, account numbers) a pattern, word lists and the context each vote on every
candidate. Expectation-maximisation estimates how far each labeler can be trusted from how they
agree, and a classifier trained on the outcome makes the decision. Everything runs as DataFrame
expressions and Spark's own learner, without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind: string, start: int, end: int>>"

# Possessive repeats and look-behinds keep matching linear in the text; they change no match.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

SECRET_WORDS = (
    "password passwort passwd pwd pass pin token key apikey secret auth bearer credential login iban account konto cuenta "
    "compte ssn passport license tel phone mobile fax telefon mail email contact card karte carte tarjeta"
).split()
PLAIN_WORDS = "version page seite chapter figure table isbn issn doi section article year vol volume no nr http https www".split()
# Unbroken strings with a digit, and groups of digits (or of account codes) parted by single spaces or hyphens.
_VALUE = r"(?=[A-Za-z_+/.-]*+[0-9])[A-Za-z0-9_+/.-]{8,}+"
_GROUP = r"\(?[A-Z]{0,3}[0-9][0-9A-Z]*+(?![a-z])\)?"
_GROUPS = rf"\+?{_GROUP}(?:[\x20-](?:[A-Z]{{4}}[\x20-])?{_GROUP})++(?!\.?[A-Za-z0-9_+/-])"
# Whatever follows a secret word and a mark: all within quotes, or up to the next space.
_ANY = r"(?:(?<=[\"'])[^\"'\r\n]++(?=[\"'])|[^\s\"'<>]*[^\s\"'<>.,;:)\]}])"
_SECRET_LABEL = rf"(?<![A-Za-z])(?i:{'|'.join(SECRET_WORDS)})[\"']?[\x20\t]{{0,2}}[=:#][\x20\t]{{0,2}}[\"']?"
_LABEL = r"[A-Za-z]{2,20}+(?![A-Za-z0-9_+/.-])[\x20\t]{0,2}[=:#]?[\x20\t]{0,2}[\"']?"
_CANDIDATE = rf"{_SECRET_LABEL}(?:{_GROUPS}|{_ANY})|(?<![A-Za-z0-9_+/.-])(?:{_LABEL})?+(?:{_GROUPS}|{_VALUE})"
LABELERS = ("shape", "words", "context", "digits")
FEATURES = (*LABELERS, "length", "digit_share", "switches")


def _places(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places in the text: ``array<struct<value, start, end>>``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Text between matches has one part more than there are matches; that part has a null value.
    parts = F.zip_with(found, F.split(text, pattern, -1), lambda v, gap: F.struct(v.alias("value"), (F.length(gap) + F.coalesce(F.length(v), F.lit(0))).alias("end")))

    # Running sums by doubling: each step adds the sum that ends ``reach`` parts earlier.
    def step(sums: Column, reach: Column) -> Column:
        earlier = lambda i: F.coalesce(F.get(sums, i - reach).end, F.lit(0))
        longer = F.transform(sums, lambda part, i: F.struct(part.value.alias("value"), (part.end + earlier(i)).alias("end")))
        return F.when(reach < F.size(sums), longer).otherwise(sums)

    placed = F.aggregate(F.array(*[F.lit(1 << bit) for bit in range(31)]), parts, step)
    matches = F.filter(placed, lambda part: part.value.isNotNull())
    return F.transform(matches, lambda m: F.struct(m.value.alias("value"), (m.end - F.length(m.value)).alias("start"), m.end.alias("end")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times but computes it once."""
    return F.transform(F.array(value), use)[0]


def _running_max(values: Column) -> Column:
    """The largest value so far at each place of an array, by doubling the reach."""
    def step(found: Column, reach: Column) -> Column:
        longer = F.transform(found, lambda x, i: F.greatest(x, F.get(found, i - reach)))
        return F.when(reach < F.size(found), longer).otherwise(found)

    return F.aggregate(F.array(*[F.lit(1 << bit) for bit in range(31)]), values, step)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, in order. Time grows with their number, not its square."""
    marked = lambda part, other: F.transform(part, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), F.lit(other).alias("other")))

    def alone(line: Column) -> Column:
        ended = _running_max(F.transform(line, lambda s: F.when(s.other, s.end).otherwise(0)))
        # From the back, the nearest start of another span is the largest negative one.
        starts = F.reverse(_running_max(F.reverse(F.transform(line, lambda s: F.when(s.other, -s.start).otherwise(-(2**31 - 1))))))
        placed = F.zip_with(F.arrays_zip(line.alias("span"), ended.alias("ended")), starts, lambda x, start: F.struct(x.span.alias("span"), x.ended.alias("ended"), (-start).alias("next")))
        kept = F.filter(placed, lambda x: ~x.span.other & (x.ended <= x.span.start) & (x.next >= x.span.end))
        return F.transform(kept, lambda x: F.struct(x.span.kind.alias("kind"), x.span.start.alias("start"), x.span.end.alias("end")))

    both = lambda found: F.when((F.size(found) == 0) | (F.size(others) == 0), found).otherwise(
        _let(F.array_sort(F.concat(marked(found, False), marked(others, True))), alone)
    )
    return _let(spans, both)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weighed(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), weighed)
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind, leftmost first; places count code points, the end excluded."""
    found = F.filter(_places(text, PATTERNS[kind]), lambda m: _valid(kind, m.value))
    spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end")))
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(SPAN))


def _candidates(text: Column) -> Column:
    """Strings that may be private, with features: ``array<struct<start, end, FEATURES...>>``."""
    def measured(m: Column) -> Column:
        before = F.regexp_extract(m.value, f"^(?:{_SECRET_LABEL}|{_LABEL})", 0)
        value = F.substring(m.value, F.length(before) + 1, F.length(m.value))
        word = F.lower(F.regexp_extract(before, "^[A-Za-z]+", 0))
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        switches = F.regexp_count(value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"))
        votes = {
            "shape": F.when((switches >= 3) & (F.length(value) >= 12), 1).when(value.rlike(r"^[0-9.]+$|/|\.[a-z]"), -1).otherwise(0),
            "words": F.when(word.isin(SECRET_WORDS), 1).when(word.isin(PLAIN_WORDS), -1).otherwise(0),
            "context": F.when(before.rlike("[=:#]"), 1).otherwise(-1),
            "digits": F.when(digits >= 6, 1).when(digits <= 2, -1).otherwise(0),
            "length": F.least(F.length(value), F.lit(64)) / 64,
            "digit_share": digits / F.length(value),
            "switches": F.least(switches, F.lit(16)) / 16,
        }
        return F.struct((m.end - F.length(value)).alias("start"), m.end.alias("end"), *[votes[f].cast("double").alias(f) for f in FEATURES])

    none = F.array().cast("array<struct<start: int, end: int, " + ", ".join(f"{f}: double" for f in FEATURES) + ">>")
    return F.when(text.rlike("[0-9=:#]"), F.transform(_places(text, _CANDIDATE), measured)).otherwise(none)


def agreed(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of being private for each pattern of votes, from the patterns' counts.

    Expectation-maximisation over the hidden truth: labelers that agree with the others gain
    weight. It starts from the share of votes in favour.
    """
    truth = {p: (1 + sum(v > 0 for v in p)) / (2 + sum(v != 0 for v in p)) for p in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        share = (1 + sum(n * truth[p] for p, n in patterns.items())) / (2 + total)
        trust = []
        for i in range(len(next(iter(patterns), ()))):
            table = {(v, side): 1.0 for v in (-1, 0, 1) for side in (0, 1)}
            for p, n in patterns.items():
                table[p[i], 1] += n * truth[p]
                table[p[i], 0] += n * (1 - truth[p])
            sums = [sum(table[v, side] for v in (-1, 0, 1)) for side in (0, 1)]
            trust.append({v: log(table[v, 1] / sums[1]) - log(table[v, 0] / sums[0]) for v in (-1, 0, 1)})
        odds = {p: log(share / (1 - share)) + sum(t[v] for t, v in zip(trust, p)) for p in patterns}
        truth = {p: 1 / (1 + exp(-max(-30.0, min(30.0, x)))) for p, x in odds.items()}
    return truth


@dataclass(frozen=True)
class SecretFinder:
    """A linear classifier of candidates; without weights it finds nothing."""

    weights: tuple[float, ...] = ()
    bias: float = 0.0

    @classmethod
    def learn(cls, docs: DataFrame, text: str = "text", most: int = 20_000) -> SecretFinder:
        """Learn from texts, without labels.

        All texts count for how far each labeler is trusted. The classifier learns from ``most`` rows
        on average: of more, a share picked by the text's hash is used.
        """
        docs = docs.select(F.col(text).alias("text"))
        share = min(1.0, most / max(1, docs.count()))
        sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
        candidates = lambda rows: rows.select(F.explode(_candidates(F.col("text"))).alias("c")).select("c.*")
        counts = candidates(docs).groupBy(*LABELERS).count().collect()
        truth = agreed({tuple(int(r[f]) for f in LABELERS): r["count"] for r in counts})
        if not truth or max(truth.values()) < 0.5 or min(truth.values()) > 0.5:
            return cls()
        found = candidates(sample).cache()
        if found.isEmpty():  # too few candidates for a sample
            found = candidates(docs).cache()
        key = F.concat_ws(",", *[F.col(f).cast("int") for f in LABELERS])
        table = F.create_map(*[F.lit(x) for p, t in truth.items() for x in (",".join(map(str, p)), t)])
        sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), table[key].alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - table[key]).alias("weight"))))
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found.select(*FEATURES, sides.alias("side")).select(*FEATURES, "side.*"))
        model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(rows)
        found.unpersist()
        return cls(tuple(float(w) for w in model.coefficients), float(model.intercept))

    def spans(self, text: Column) -> Column:
        if not self.weights:
            return F.array().cast(SPAN)
        score = lambda c: sum((c[f] * w for f, w in zip(FEATURES, self.weights)), F.lit(self.bias))
        private = F.filter(_candidates(text), lambda c: score(c) > 0)
        return F.transform(private, lambda c: F.struct(F.lit("secret").alias("kind"), c.start.alias("start"), c.end.alias("end")))


def with_spans(docs: DataFrame, finder: SecretFinder, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``private_spans``, the latter with what the classifier adds.

    Spans are ordered by kind (email, ip, card, phone, secret), then start. The classifier's spans
    never overlap those of the patterns. A null text has no spans. Columns of these two names are
    replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("pattern_spans", F.concat(*[pattern_spans(whole, kind) for kind in PATTERNS]))
    return found.withColumn("private_spans", F.concat("pattern_spans", _apart(finder.spans(whole), F.col("pattern_spans"))))


# Parts of a text are cut from blocks of this many code points, since counting starts at a string's beginning.
_BLOCK = 4096


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Of overlapping spans, the later ones stand for what the earlier ones leave, so nothing private stays.
    """
    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _BLOCK).cast("int")
        part = F.array_join(F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(part, start - first * _BLOCK + 1, end - start)).otherwise("")

    def replaced(x: Column) -> Column:
        done = lambda i: F.coalesce(F.get(x.ended, i - 1), F.lit(0))
        parts = F.transform(x.spans, lambda s, i: F.when(s.end > done(i), F.concat(between(x.blocks, done(i), s.start), F.lit("["), F.upper(s.kind), F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(parts, ""), between(x.blocks, F.element_at(x.ended, -1), F.length(text)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    known = _let(ordered, lambda o: F.struct(o.alias("spans"), _running_max(F.transform(o, lambda s: s.end)).alias("ended"), blocks.alias("blocks")))
    return F.when(F.size(spans) > 0, _let(known, replaced)).otherwise(text)
