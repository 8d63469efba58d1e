"""Quality of texts by an additive model of simple measures and their pairs.

Each measure is cut into bins and has a lookup table with one value a bin; chosen pairs of
measures have one a pair of bins. Training boosts the tables in turn, each time by a shallow tree
on one measure or pair alone. A text's score is the sum of its bins' values, as a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import ROW_BITS, by_block, split_words, text_bytes

MEASURES = (
    "words", "word_length", "longest_word", "capitals", "digits", "symbols", "exclamations", "foreign", "sentence_ends",
    "commas", "distinct_words", "stutter", "distinct_passages", "lines",
)
_ASCII = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>@^_~={}[]\\/+`", "exclamations": b"!?", "lines": b"\n",
}
_IS = {name: np.isin(np.arange(256), list(letters)) for name, letters in _ASCII.items()}
_SENTENCE, _COMMA = np.isin(np.arange(256), list(b".!?")), np.isin(np.arange(256), list(b",;:"))


def measures(texts: pa.Array) -> np.ndarray:
    """One row a text, one column a measure, for up to 4,096 texts: shares, but for lengths and counts of words."""
    n, words = len(texts), split_words(texts)
    offsets, data = text_bytes(texts)
    inside = lambda mask: np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
    per_text = lambda owner: np.bincount(owner, minlength=n)
    owner, size = words.text, words.end - words.start
    chars, found = np.maximum(inside((data & 0xC0) != 0x80), 1), np.maximum(np.diff(words.first), 1)
    columns = {name: inside(mask[data]) / chars for name, mask in _IS.items()}
    columns["foreign"] = inside(data >= 0xC0) / chars
    columns["words"] = np.log1p(np.diff(words.first))
    columns["word_length"] = np.bincount(owner, size, n) / found
    longest, some = np.zeros(n), np.diff(words.first) > 0
    longest[some] = np.maximum.reduceat(size, words.first[:-1][some]) if some.any() else 0
    columns["longest_word"] = np.log1p(longest)
    last = data[words.end - 1]
    columns["sentence_ends"] = per_text(owner[_SENTENCE[last]]) / found
    columns["commas"] = per_text(owner[_COMMA[last]]) / found
    columns["stutter"] = per_text(owner[1:][(words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])]) / found

    def distinct(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Share of distinct ones, 1 if there are none. A text's number takes the place of some hash bits."""
        marked = np.sort((owners.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (hashes >> np.uint64(ROW_BITS)))
        new = np.ones(len(marked), bool)
        new[1:] = marked[1:] != marked[:-1]
        total = per_text(owners)
        return np.where(total > 0, per_text((marked[new] >> np.uint64(64 - ROW_BITS)).astype(np.int64)) / np.maximum(total, 1), 1.0)

    columns["distinct_words"] = distinct(owner, words.hash)
    begin, passages = words.windows(5)
    columns["distinct_passages"] = distinct(owner[begin], passages)
    return np.column_stack([columns[name] for name in MEASURES])


@dataclass(frozen=True)
class Boosting:
    """How the tables are learned. ``shrink`` steadies bins with few texts."""

    bins: int = 32
    rounds: int = 120
    rate: float = 0.15
    pairs: int = 6
    shrink: float = 2.0


def _gain(g: np.ndarray, h: np.ndarray, shrink: float) -> np.ndarray:
    return g * g / (h + shrink)


def _shallow_tree(g: np.ndarray, h: np.ndarray, shrink: float, depth: int = 2) -> np.ndarray:
    """Values by bin of a tree that cuts a measure's bins at most ``depth`` times in a row."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h, shrink) + _gain(g.sum() - left_g, h.sum() - left_h, shrink)
    if depth and len(g) > 1 and gains.max() > _gain(g.sum(), h.sum(), shrink) + 1e-9:
        cut = int(gains.argmax()) + 1
        return np.concatenate([_shallow_tree(g[part], h[part], shrink, depth - 1) for part in (slice(cut), slice(cut, None))])
    return np.full(len(g), g.sum() / (h.sum() + shrink))


def _quarters(g: np.ndarray, h: np.ndarray, shrink: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of two measures at once, each in two."""

    def sums(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        rows, columns = low[:-1, -1:], low[-1:, :-1]
        low, total = low[:-1, :-1], low[-1, -1]
        return np.stack([low, rows - low, columns - low, total - rows - columns + low])

    qg, qh = sums(g), sums(h)
    gains = _gain(qg, qh, shrink).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = (qg[:, i, j] / (qh[:, i, j] + shrink)).reshape(2, 2)
    table = values[np.ix_((np.arange(g.shape[0]) > i).astype(int), (np.arange(g.shape[1]) > j).astype(int))]
    return float(gains[i, j] - _gain(g.sum(), h.sum(), shrink)), table


@dataclass
class AdditiveModel:
    """Bin edges and tables; ``pairs`` names the measures of each table in ``pair_tables``."""

    edges: np.ndarray
    base: float = 0.0
    tables: np.ndarray | None = None
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, how: Boosting = Boosting()) -> AdditiveModel:
        """Learn from measures and labels of 0 or 1. With one label only, or no rows, nothing but the base counts."""
        edges = np.quantile(x, np.linspace(0, 1, how.bins + 1)[1:-1], axis=0).T if len(y) else np.zeros((len(MEASURES), how.bins - 1))
        share = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(edges, float(np.log(share / (1 - share))), np.zeros((len(edges), how.bins)))
        if len(np.unique(y)) < 2:
            return model
        bins, total = model.bins(x), np.full(len(y), model.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return y - p, p * (1 - p)

        def tally(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            g, h = slopes()
            return np.bincount(cells, g, size), np.bincount(cells, h, size)

        for _ in range(how.rounds):
            for m, cells in enumerate(bins):
                step = how.rate * _shallow_tree(*tally(cells, how.bins), how.shrink)
                model.tables[m] += step
                total += step[cells]
        size, shape = how.bins**2, (how.bins, how.bins)
        both = {pair: bins[pair[0]] * how.bins + bins[pair[1]] for pair in combinations(range(len(bins)), 2)}
        gain = {pair: _quarters(*[t.reshape(shape) for t in tally(cells, size)], how.shrink)[0] for pair, cells in both.items()}
        model.pairs = sorted(gain, key=lambda p: (-gain[p], p))[:how.pairs]
        model.pair_tables = [np.zeros(shape) for _ in model.pairs]
        for _ in range(how.rounds):
            for pair, table in zip(model.pairs, model.pair_tables):
                step = how.rate * _quarters(*[t.reshape(shape) for t in tally(both[pair], size)], how.shrink)[1]
                table += step
                total += step.ravel()[both[pair]]
        return model

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        bins = self.bins(x)
        total = self.base + sum(table[cells] for table, cells in zip(self.tables, bins))
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total = total + table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


class QualityClassifier:
    """Scores text columns with a model learned from labelled documents."""

    def __init__(self, model: AdditiveModel):
        self.model = model

    @classmethod
    def learn(cls, docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most: int = 20_000, how: Boosting = Boosting()) -> QualityClassifier:
        """Learn from the texts of ``docs`` that have a row in ``labels`` with a label of 0 or 1.

        Of more than ``most`` labels, a share picked by the key's hash is used, ``most`` on
        average; this bounds the training alone. Null keys and labels don't count, a null text is
        an empty one, and a document with several rows counts for each.
        """
        labels = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
        share = min(1.0, most / max(1, labels.count()))
        chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
        texts = docs.select(F.col(key).alias("key"), F.col("text")).join(F.broadcast(chosen), "key").select("text", "label")

        def measured(batches):
            for batch in batches:
                x = by_block(lambda part: pa.array(list(measures(part))), batch["text"], pa.list_(pa.float64()))
                yield pa.record_batch({"x": x, "label": batch["label"]})

        rows = texts.mapInArrow(measured, "x array<double>, label double").orderBy("label", "x").toArrow()
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
        return cls(AdditiveModel.fit(x, rows["label"].to_numpy(), how))

    def score(self, text: Column) -> Column:
        """From 0 to 1, higher for texts that more likely have label 1; a null text is an empty one."""
        model = self.model

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return by_block(lambda part: pa.array(model.score(measures(part))), texts, pa.float64())

        return scored.asNondeterministic()(text)
