"""Words of many texts at once: positions and 64-bit hashes, computed with array operations.

A word is a run of characters other than space and the ASCII controls 9 to 13. Word hashes are
polynomials over the word's UTF-8 bytes and window hashes polynomials over word hashes, so both
come from running sums; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20
ROW_BITS = 12  # and at most 2**12 rows, so that a row's number fits beside a hash

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so invertible modulo 2**64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; the longest table made so far is kept."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span, whatever its place in the array."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=total[1:])
    inverse = pow(base, -1, 1 << 64)
    return (total[ends] - total[starts]) * _power(inverse, len(values) + 1)[starts]


@dataclass
class Words:
    """Words of consecutive texts: text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def trimmed(self, edge: np.ndarray) -> Words:
        """The same words without bytes for which ``edge`` holds at their ends; one byte is left at least."""
        start, end = self.start.copy(), self.end.copy()
        for place, inner, step in ((start, start, 1), (end, end - 1, -1)):
            at = np.flatnonzero(edge[self.data[inner]] & (end - start > 1))
            while len(at):
                place[at] += step
                at = at[edge[self.data[place[at] - (step < 0)]] & (end[at] - start[at] > 1)]
        return Words(self.data, start, end, _hash_words(self.data, start, end), self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows of ``width`` words within one text, and their hashes."""
        n = np.maximum(np.diff(self.first) - width + 1, 0)
        begin = np.repeat(self.first[:-1] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        return begin, self.spans(begin, begin + width)

    def spans(self, begin: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        """Hash of the word sequences [begin, end); another salt gives an independent hash."""
        values = mix(self.hash + np.uint64(salt)) if salt else self.hash
        return mix(_span_sums(values, begin, end, _WORD_BASE))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each word, block by block, so that working arrays stay small for a very long text."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES)))
        base = start[at]
        block = data[base:end[to - 1]].astype(np.uint64) + np.uint64(1)
        out[at:to] = _span_sums(block, start[at:to] - base, end[at:to] - base, _BYTE_BASE)
        at = to
    return mix(out + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an Arrow string array; a null text has none. ``lower`` folds A-Z."""
    offsets, data = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    word = ~_IS_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # two texts never share a word
    opens[edges] |= word[edges]
    closes[edges - 1] |= word[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, _hash_words(data, start, end), np.searchsorted(start, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of an Arrow string array, nulls as empty texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, index, data = texts.buffers()
    offsets = np.frombuffer(index, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], raw[offsets[0]:offsets[-1]]


def text_blocks(texts: pa.Array) -> list[slice]:
    """Row ranges that hold about ``BLOCK_BYTES`` of text each, one row at least and 4,096 at most."""
    ends = text_bytes(texts)[0][1:]
    cuts = [0]
    while cuts[-1] < len(texts):
        done = ends[cuts[-1] - 1] if cuts[-1] else 0
        full = int(np.searchsorted(ends, done + BLOCK_BYTES, side="right"))
        cuts.append(min(max(cuts[-1] + 1, full), cuts[-1] + (1 << ROW_BITS)))
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into those ranges."""
    for batch in batches:
        for part in text_blocks(batch.column(text)):
            yield batch.slice(part.start, part.stop - part.start)


def by_block(function: Callable[[pa.Array], pa.Array], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """Apply an array function to each range in turn, so that its working memory stays bounded."""
    return pa.concat_arrays([function(texts[part]).cast(kind) for part in text_blocks(texts)] or [pa.array([], kind)])
