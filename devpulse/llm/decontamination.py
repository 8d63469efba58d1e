"""Benchmark decontamination that sees through changed numbers, names and units.

Texts are turned into templates: numbers, names and units become typed placeholders. Windows of
template words are joined with those of the benchmark by hash. Whether a capital letter shows a name
depends on the sentence, so each text has several templates. A question counts as found where
the windows of one alignment cover enough of it and its placeholders are filled consistently:
one value in the benchmark always stands for one value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import Words, blocks, mix, split_words

UNITS = (
    "% mm cm m km in ft yd mi mg g kg t oz lb ml cl l s min h ms hz w kw v a j k c f kb mb gb tb usd eur gbp $ € £ "
    "percent meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents degree degrees"
).split()
NUMBERS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
# Common words that open sentences with a capital letter and aren't names.
COMMON = (
    "what who whom whose which when where why how if in on at by for from to of with as and or but so then than that this "
    "these those the an there here he she it they we you his her its their our your my is are was were do does did has have "
    "had can could should would after before during each every all some any no not"
).split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 13, 17))
WITHIN, ANYWHERE, PLAIN, EXACT = range(4)
Kinds = Sequence[tuple[int, int]]  # templates and the widths of their windows


@dataclass(frozen=True)
class Match:
    """Windows of ``width`` template words; ``share`` of an item's windows must be found.

    A passage of ``run`` words is enough too, however long the item: that many words hold
    ``run - width + 1`` windows, which must follow one another in both texts.

    An item with fewer words than a window is one window by itself. Items of fewer than ``least``
    words, and those that are nearly all placeholders, must have the same words in the document.
    Benchmarks of up to ``broadcast_bytes`` of text are sent to every task; larger ones are
    joined by shuffling.
    """

    width: int = 6
    share: float = 0.5
    run: int = 13
    least: int = 5
    broadcast_bytes: int = 32 << 20


_UNIT_HASHES, _NUMBER_HASHES, _COMMON_HASHES = (np.sort(split_words(pa.array([" ".join(x)])).hash) for x in (UNITS, NUMBERS, COMMON))
_MARKS = np.isin(np.arange(256), list(b".,;:!?()[]{}\"'*_"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_ENDS = np.isin(np.arange(256), list(b".!?:"))
_BREAKS = np.isin(np.arange(256), list(b"\n\r"))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted array."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.searchsorted(known, hashes).clip(0, len(known) - 1)] == hashes


def _capital(cased: Words, lower: Words) -> np.ndarray:
    """Which words begin with a capital letter of any alphabet and go on in small letters."""
    initial = cased.data[cased.start]
    size = 1 + (initial >= 0xC0) + (initial >= 0xE0).astype(int) + (initial >= 0xF0)
    last = cased.end - 1

    def differ(at: np.ndarray) -> np.ndarray:  # lower-casing keeps a letter's place in its word, but for a few letters
        there = lower.start + at - cased.start
        return cased.data[np.minimum(at, last)] != lower.data[np.minimum(there, lower.end - 1)]

    first = differ(cased.start) | (size > 1) & differ(cased.start + 1) | (size > 2) & differ(cased.start + 2)
    second = cased.start + size
    return first & (second <= last) & (cased.data[np.minimum(second, last)] > 90) & ~differ(second) & ~differ(second + 1)


def templates(texts: pa.Array) -> tuple[Words, dict[int, tuple[Words, np.ndarray]]]:
    """Words of the texts, and each template with the words that are placeholders there.

    Marks around a word don't count. A word with a digit and a number word are numbers, and a unit
    right after a number is a unit. Names differ:
    ``WITHIN`` takes words that start with a capital letter within a sentence, ``ANYWHERE`` all
    that do, except common words, and ``PLAIN`` none. ``EXACT`` has no placeholders at all. Other words count lower-cased.
    """
    cased, whole = split_words(texts).trimmed(_MARKS), split_words(pc.utf8_lower(texts))
    words = whole.trimmed(_MARKS)
    n = len(words.start)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[words.data])))
    number = (digits[words.end] > digits[words.start]) | _among(words.hash, _NUMBER_HASHES)
    after = np.zeros(n, bool)
    after[1:] = number[:-1]
    unit = after & _among(words.hash, _UNIT_HASHES)
    capital = _capital(cased, words)
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[words.data])))
    starts = np.ones(n, bool)
    starts[1:] = _ENDS[whole.data[whole.end[:-1] - 1]] | (breaks[whole.start[1:]] > breaks[whole.end[:-1]])
    starts[words.first[:-1][np.diff(words.first) > 0]] = True
    names = {WITHIN: capital & ~starts, ANYWHERE: capital & ~_among(words.hash, _COMMON_HASHES), PLAIN: np.zeros(n, bool)}
    made = {}
    for kind, name in names.items():
        hashes = np.select([number, unit, name], [NUMBER, UNIT, NAME], words.hash)
        made[kind] = replace(words, hash=mix(hashes + np.uint64(kind))), number | unit | name
    made[EXACT] = replace(words, hash=mix(words.hash + np.uint64(EXACT))), np.zeros(n, bool)
    return words, made


def _windows(ids: pa.Array, texts: pa.Array, match: Match, kinds: Kinds | None, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Windows of each template and width with their placeholders' values; at least half are words.

    Without ``kinds`` the texts are the benchmark's: each has windows of one width, numbered in
    order (``nth``), and exact ones only if it has no others. ``known`` are the only hashes wanted.
    """
    words, made = templates(texts)
    text_of, counts = words.text, {kind: np.concatenate(([0], np.cumsum(slot))) for kind, (_, slot) in made.items()}
    items, nth = kinds is None, np.zeros(len(text_of) + 1, np.int64)
    if items:
        # The plain template has the fewest placeholders, so its windows are all that a text has.
        lengths = np.diff(words.first)
        size = np.minimum(lengths, match.width)
        begin = np.arange(len(text_of))
        begin = begin[begin + size[text_of] <= words.first[text_of + 1]]
        text = text_of[begin]
        usual = (lengths[text] >= match.least) & (2 * (counts[PLAIN][begin + size[text]] - counts[PLAIN][begin]) <= size[text])
        exact = np.bincount(text[usual], minlength=len(lengths)) == 0
        nth[begin[usual | exact[text]] + 1] = 1
        nth = np.cumsum(nth)
        kinds = [(kind, width) for kind in made for width in range(1, match.width + 1)]
    for kind, width in kinds:
        (template, slot), slots = made[kind], counts[kind]
        begin, key = template.windows(width)
        keep = 2 * (slots[begin + width] - slots[begin]) <= width
        if items:
            keep &= (size[text_of[begin]] == width) & (exact[text_of[begin]] == (kind == EXACT))
        if known is not None:
            keep &= _among(key, known)
        begin, key = begin[keep], key[keep]
        for at in range(0, len(begin), 100_000):
            part = slice(at, at + 100_000)
            text, place = text_of[begin[part]], begin[part, None] + np.arange(width)
            filled = slot[place]
            offsets = np.concatenate(([0], np.cumsum(filled.sum(1))))
            columns = {
                "id": ids.take(pa.array(text)),
                "at": pa.array(begin[part] - words.first[text]),
                "nth": pa.array(nth[begin[part]] - nth[words.first[text]]),
                "template": pa.array(np.full(len(text), kind, np.int32)),
                "width": pa.array(np.full(len(text), width, np.int32)),
                "key": pa.array(key[part].view(np.int64)),
                "filled": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.hash[place[filled]].view(np.int64)),
            }
            yield pa.record_batch(list(columns.values()), list(columns))


def _all_windows(rows: DataFrame, match: Match, kinds: Kinds | None = None, known: np.ndarray | None = None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            yield from _windows(part["id"], part["text"], match, kinds, known)

    return rows.mapInArrow(run, "id long, at long, nth long, template int, width int, key long, filled array<long>")


def find_items(docs: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, and the item's windows found and in all.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns aren't read, and
    rows without an id or text hold nothing. Documents without an item have no row, and repeated rows
    of an id give one row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna()
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").dropna().distinct()
    wanted = _all_windows(items, match)
    kinds = [(r.template, r.width) for r in wanted.select("template", "width").distinct().collect()]
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    known = None
    if size <= match.broadcast_bytes:
        known = np.sort(wanted.select("key").distinct().toArrow()["key"].to_numpy().view(np.uint64))
    found = _all_windows(docs, match, kinds, known).drop("nth", "template", "width").withColumnsRenamed({"id": "doc_id", "filled": "doc_filled"})
    wanted = wanted.withColumnsRenamed({"id": "item_id", "at": "item_at", "filled": "item_filled"})
    sizes = wanted.groupBy("item_id").agg(F.count_distinct("nth").alias("n_item"))
    pairs = F.transform(
        F.arrays_zip("item_filled", "doc_filled"), lambda p: F.struct(p.item_filled.alias("item"), p.doc_filled.alias("doc"))
    )
    # Windows of one alignment and template; its placeholders are at most as many as the item's words.
    aligned = (
        found.join(wanted, "key")
        .groupBy("doc_id", "item_id", "template", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.sort_array(F.collect_set("nth")).alias("nths"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item"))))
    )
    steps = match.run - match.width
    ahead = F.slice("nths", F.lit(steps + 1), F.size("nths"))
    run = F.array_contains(F.zip_with("nths", ahead, lambda a, b: F.coalesce(b - a == steps, F.lit(False))), True)
    places = aligned.select("doc_id", "item_id", run.alias("run"), F.explode("nths").alias("nth"))
    counts = places.groupBy("doc_id", "item_id", "nth").agg(F.max("run").alias("run")).groupBy("doc_id", "item_id")
    return (
        counts.agg(F.count("*").alias("n_found"), F.max("run").alias("run"))
        .join(sizes, "item_id")
        .where(F.col("run") | (F.col("n_found") >= match.share * F.col("n_item")))
        .select("doc_id", "item_id", "n_found", "n_item")
    )
