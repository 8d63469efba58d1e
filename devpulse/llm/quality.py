"""Quality rules: counts of junk signs and compression bands.

Repetitive text compresses too well and random text too badly. Each text is compressed with
Zstandard as a whole and in chunks of fixed size, and both ratios must lie in the band that
prose of that length falls into; short texts have wider bands, since they hardly compress.
Letters of any alphabet take one byte each for this, so that scripts are judged alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from devpulse.llm.words import Words, by_block, split_words, text_bytes

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, odd_chunks double, base_failed boolean, kept boolean"
)
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio (bytes before by bytes after) for each length.

    Bytes are those of ``letters_as_bytes``. ``lengths[i]`` is the first length that band ``i + 1`` holds for. A text is rejected if
    its own ratio is out of its band, or if more than ``odd_share`` of its chunks are. The last chunk ends
    where the text does, so that every byte of a text longer than a chunk is in one.
    """

    lengths: tuple[int, ...] = (256, 1024, 4096, 16384)
    lowest: tuple[float, ...] = (0.0, 1.15, 1.3, 1.4, 1.5)
    highest: tuple[float, ...] = (2.6, 2.8, 3.2, 3.8, 4.5)
    chunk: int = 4096
    odd_share: float = 0.25
    level: int = 3
    min_words: int = 20
    max_repeat_percent: int = 30

    def fits(self, length: int, ratio: float) -> bool:
        band = int(np.searchsorted(self.lengths, length, side="right"))
        return self.lowest[band] <= ratio <= self.highest[band]


def repeated_words(words: Words, width: int = 8) -> np.ndarray:
    """For each text, the words inside windows of ``width`` words that it holds more than once."""
    begin, key = words.windows(width)
    order = np.lexsort((key, words.text[begin]))
    same = (np.diff(key[order]) == 0) & (np.diff(words.text[begin][order]) == 0)
    found = np.zeros(len(begin), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    edge = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edge, begin[found], 1)
    np.add.at(edge, begin[found] + width, -1)
    return _sums(np.cumsum(edge)[:-1] > 0, words.first)


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's part."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[first])


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


def letters_as_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts with one byte for each letter of an alphabet, and their new offsets.

    Alphabets beyond ASCII (code points below U+3000) spend a second and third byte on what all
    their letters share, and would seem repetitive. The byte that is left tells 128 letters apart.
    Ideographs, syllables and emoji say more than a letter, and keep all their bytes.
    """
    keep, data = np.ones(len(data), bool), data.copy()
    two, three = np.flatnonzero((data >= 0xC2) & (data < 0xE0)), np.flatnonzero((data >= 0xE0) & (data < 0xE3))
    last = np.concatenate((two + 1, three + 2))
    data[last] = 0x80 | (data[last - 1] & 1) << 6 | data[last] & 0x3F
    keep[two] = keep[three] = keep[three + 1] = False
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def _compression(raw: bytes, bands: Bands, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its chunks that are out of band."""
    if not raw:
        return 0.0, 0.0
    ratio = len(raw) / len(packer.compress(raw))
    cuts = [*range(0, len(raw) - bands.chunk + 1, bands.chunk)]
    if cuts and len(raw) % bands.chunk:
        cuts.append(len(raw) - bands.chunk)
    odd = sum(not bands.fits(bands.chunk, bands.chunk / len(packer.compress(raw[i:i + bands.chunk]))) for i in cuts)
    return ratio, odd / max(1, len(cuts))


def _measure(texts: pa.Array, bands: Bands) -> pa.Array:
    words = split_words(texts)
    offsets, data = text_bytes(texts)
    n_words = np.diff(words.first)
    packer = zstandard.ZstdCompressor(level=bands.level)
    letters, ends = letters_as_bytes(data, offsets)
    whole = letters.tobytes()
    packed = [_compression(whole[a:b], bands, packer) for a, b in zip(ends[:-1], ends[1:])]
    ratio, odd = (np.array(x, float) for x in zip(*packed))
    code_points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    repeats = repeated_words(words)
    failed = (n_words < bands.min_words) | (100 * repeats > bands.max_repeat_percent * n_words)
    fits = np.array([bands.fits(n, r) for n, r in zip(np.diff(ends), ratio)], bool)
    columns = {
        "n_words": n_words,
        "word_chars": np.diff(np.concatenate(([0], np.cumsum(code_points[words.end] - code_points[words.start])))[words.first]),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([_duplicate_lines(t or "") for t in texts.to_pylist()], np.int64),
        "n_repeat_words": repeats,
        "ratio": ratio,
        "odd_chunks": odd,
        "base_failed": failed,
        "kept": ~failed & fits & (odd <= bands.odd_share),
    }
    return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns))


def quality(text: Column, bands: Bands = Bands()) -> Column:
    """Measures and verdict of a text column, as a struct of ``FIELDS``.

    ``base_failed`` holds for texts with too few words or too many repeated ones; ``kept`` holds
    for those that pass this and lie in the compression bands. A null text counts as empty, and
    an empty text fails. Every row is judged by its own text alone, so copies get equal verdicts.
    """

    kind = to_arrow_type(StructType.fromDDL(FIELDS))

    @F.arrow_udf(FIELDS)
    def measure(texts: pa.Array) -> pa.Array:
        return by_block(lambda part: _measure(part, bands), texts, kind)

    return measure.asNondeterministic()(text)  # so that a filter on the result doesn't run it again
