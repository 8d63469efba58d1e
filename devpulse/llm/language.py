"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its letters' vectors,
each permuted by the letter's place; a text's vector bundles (adds) those of its trigrams, and a
language's prototype those of its texts. A text gets the language with the nearest prototype by
cosine.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import by_block

# Letters fall into classes: a to z have their own, the others share the rest. 0 parts words.
CLASSES = 64
_TABLE = 1 << 22  # cells of a table of texts by trigrams, which bounds the memory of a task
UNDETERMINED = "und"
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter class of each code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    letters = np.array([c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "L"])
    table[letters] = 27 + letters % (CLASSES - 27)
    table[97:123] = np.arange(1, 27)
    return table


@lru_cache(maxsize=4)
def _letter_vectors(dimensions: int) -> np.ndarray:
    signs = np.random.default_rng(7).integers(0, 2, (CLASSES, dimensions), np.int8)
    return (2 * signs - 1).astype(np.float32)


def text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    """One unit vector a text, zero for a text without letters."""
    parts = [(t or "").lower() for t in texts.to_pylist()]
    points = np.frombuffer(" ".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    letters = _classes()[points].astype(np.int64)
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0  # one gap between words
    letters, text = letters[keep], text[keep]
    grams = (letters[:-2] * CLASSES + letters[1:-1]) * CLASSES + letters[2:]
    inside = text[:-2] == text[2:]
    known, place = np.unique(grams[inside], return_inverse=True)
    order = np.argsort(place, kind="stable")
    text, place = text[:-2][inside][order], place[order]
    vectors = _letter_vectors(dimensions)
    first, second = np.roll(vectors, 2, 1), np.roll(vectors, 1, 1)
    bundled = np.zeros((len(parts), dimensions), np.float32)
    width = max(1, _TABLE // max(dimensions, len(parts)))  # trigrams at a time
    for at in range(0, len(known), width):
        some = known[at:at + width]
        bound = first[some // CLASSES**2] * second[some // CLASSES % CLASSES] * vectors[some % CLASSES]
        these = slice(*np.searchsorted(place, (at, at + width)))
        counts = np.bincount(text[these] * len(some) + place[these] - at, minlength=len(parts) * len(some))
        bundled += counts.reshape(len(parts), len(some)).astype(np.float32) @ bound
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9)


@dataclass
class Profiles:
    """Language prototypes, one unit vector for each language."""

    languages: list[str]
    vectors: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = 1024, most: int = 40_000) -> Profiles:
        """Learn from labelled texts.

        Rows without text or label are left out. Of more than ``most`` rows, a share picked by
        the text's hash is used, ``most`` rows on average; this bounds the training alone.
        """
        rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
        share = min(1.0, most / max(1, docs.where(F.col(lang).isNotNull()).count()))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

        def bundle(batches):
            sums: dict[str, np.ndarray] = {}
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    vectors, labels = text_vectors(part["text"], dimensions), np.array(part["lang"].to_pylist())
                    for label in set(labels.tolist()):
                        sums[label] = sums.get(label, 0) + vectors[labels == label].sum(0, dtype=np.float64)
            for label, vector in sums.items():
                yield pa.record_batch({"lang": [label] * dimensions, "at": np.arange(dimensions, dtype=np.int32), "sum": vector})

        sums = rows.mapInArrow(bundle, "lang string, at int, sum double").groupBy("lang", "at").agg(F.sum("sum").alias("sum"))
        found = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "sum"))).sum.alias("sum")).orderBy("lang").collect()
        vectors = np.array([r["sum"] for r in found], np.float32).reshape(len(found), dimensions)
        return cls([r["lang"] for r in found], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))

    def predict(self, text: Column) -> Column:
        """``struct<lang, score>`` of a text column, the score being the cosine, 0 at least.

        A text that is null or has no letter gets ``und`` and 0, and so do all texts if nothing
        was learned. A text with letters but no trigram, and a tie, get the first language.
        """
        languages, prototypes = self.languages, self.vectors

        def block(texts: pa.Array) -> pa.Array:
            letters = np.array([bool(t) and bool(_classes()[np.frombuffer(t.encode("utf-32-le"), np.uint32)].any()) for t in texts.to_pylist()], bool)
            if not languages:
                letters[:] = False
            cosines = text_vectors(texts, prototypes.shape[1]) @ prototypes.T if languages else np.zeros((len(texts), 1))
            best = cosines.argmax(1)
            names = np.where(letters, np.array(languages or [UNDETERMINED], object)[best], UNDETERMINED)
            score = np.where(letters, cosines.max(1), 0).clip(0, 1).astype(float)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], fields=list(_RESULT))

        @F.arrow_udf("lang string, score double")
        def nearest(texts: pa.Array) -> pa.Array:
            return by_block(block, texts, _RESULT)

        return nearest.asNondeterministic()(text)
