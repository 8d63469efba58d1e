"""Fill-in-the-middle samples: a text is cut in three, and its middle moved to the end.

Cuts fall between units: characters, or words with the white space after them. The UTF-8 text is
seen as blocks of fixed size, and a Fenwick tree holds how many units and characters start in
them. A descent through the tree finds the block of a cut; only that block is searched for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.llm.words import by_block

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_RESULT = pa.struct([
    ("form", pa.string()), ("n_units", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
])


@dataclass(frozen=True)
class Infilling:
    """Of 100 texts, how many are cut, and how many of these begin with the suffix."""

    percent_cut: int = 90
    percent_suffix_first: int = 20
    words: bool = False


class UnitIndex:
    """Finds where each unit of a text starts."""

    def __init__(self, raw: bytes, words: bool = False):
        data = np.frombuffer(raw, np.uint8)
        self.size = len(data)
        self.char_starts = (data & 0xC0) != 0x80
        self.starts = self.char_starts
        if words:
            space = _SPACE[data]
            self.starts = ~space
            self.starts[1:] &= space[:-1]
            self.starts[:1] = True
        self.blocks = -(-self.size // BLOCK_BYTES)
        self.units, self.chars = self._tree(self.starts), self._tree(self.char_starts)
        self.n_units = int(np.count_nonzero(self.starts))

    def _tree(self, starts: np.ndarray) -> list[int]:
        """Entry i, from 1, has the count of the blocks up to i, as many as i's lowest bit says."""
        tree = [0, *(int(np.count_nonzero(starts[at:at + BLOCK_BYTES])) for at in range(0, self.size, BLOCK_BYTES))]
        for i in range(1, self.blocks + 1):
            above = i + (i & -i)
            if above <= self.blocks:
                tree[above] += tree[i]
        return tree

    def find(self, unit: int) -> tuple[int, int]:
        """Bytes and characters before a unit, counted from 0; the unit after the last is the end."""
        block, chars, left = 0, 0, unit
        for bit in reversed(range(self.blocks.bit_length())):
            ahead = block + (1 << bit)
            if ahead <= self.blocks and self.units[ahead] <= left:
                block, chars, left = ahead, chars + self.chars[ahead], left - self.units[ahead]
        start = block * BLOCK_BYTES
        if start >= self.size:
            return self.size, chars
        place = int(np.flatnonzero(self.starts[start:start + BLOCK_BYTES])[left])
        return start + place, chars + int(np.count_nonzero(self.char_starts[start:start + place]))


def _sample(text: str, draws: list[int], how: Infilling) -> tuple:
    raw = text.encode()
    index = UnitIndex(raw, how.words)
    n = index.n_units
    if not text or any(m in text for m in MARKERS) or draws[2] % 100 >= how.percent_cut:
        return "plain", n, None, None, text
    (a, before), (b, to) = sorted(index.find(d % (n + 1)) for d in draws[:2])
    prefix, middle, suffix = raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()
    if draws[3] % 100 < how.percent_suffix_first:
        return "spm", n, before, to - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", n, before, to - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def draws(seed: int, key: Column) -> Column:
    """Four numbers below 2**32 that depend on seed and key alone; a null key counts as an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def infilled(text: Column, key: Column, seed: int = 1, how: Infilling = Infilling()) -> Column:
    """``struct<form, n_units, prefix_chars, middle_chars, output>`` of each text.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    by what seed and key draw. Texts that are empty or hold a marker stay plain, and so does a
    null, as an empty text; plain ones have null lengths. Equal texts with equal keys are cut alike.
    """

    @F.arrow_udf("form string, n_units long, prefix_chars long, middle_chars long, output string")
    def cut(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        numbers = iter(drawn.to_pylist())

        def block(part: pa.Array) -> pa.Array:
            rows = [_sample(t or "", next(numbers), how) for t in part.to_pylist()]
            return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], fields=list(_RESULT))

        return by_block(block, texts, _RESULT)

    return cut.asNondeterministic()(text, draws(seed, key))


def restored(output: Column, form: Column) -> Column:
    """The text that a sample was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    joined = lambda *places: F.concat(*[parts[i] for i in places])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
