"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

A word's symbols form a doubly linked list. Possible merges wait in a priority queue by rank;
an entry whose symbols have changed meanwhile is stale and skipped. Words repeat, so each task
keeps the encodings it has made, up to a bound.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.words import by_block

# Encoded words, and runs between spaces, that a process keeps before it starts afresh.
KEPT_WORDS = 400_000
# More than any word has bytes.
PLACES = 1 << 31
_IDS = pa.list_(pa.int32())
_ROUND_TRIP = pa.struct([("ids", _IDS), ("ids_sha256", pa.string()), ("decoded", pa.string())])
_SQL_TYPES = {_IDS: "array<int>", _ROUND_TRIP: "ids array<int>, ids_sha256 string, decoded string"}


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next above 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Vocabulary(dict):
    """Merges and tokens of a tokenizer file; as a mapping, from a run of text to its packed ids."""

    def __init__(self, spec: str):
        super().__init__()
        self.words: dict[str, bytes] = {}
        parsed = json.loads(spec)
        model = parsed["model"]
        ids, letters = model["vocab"], _byte_letters()
        self.inner = [ids[letters[b]] for b in range(256)]
        self.last = [ids[letters[b] + (model["end_of_word_suffix"] or "")] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank * PLACES for rank, (a, b, _) in enumerate(self.pairs)}
        splits = [s["pattern"]["Regex"] for s in parsed["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        # White space by Unicode's definition, as the file's patterns mean it.
        self.word = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, run: str) -> bytes:
        """Ids of a run of text without spaces, which may hold several words."""
        if len(self) >= KEPT_WORDS:
            self.clear()
        # Letters are lowered one by one, so that a final sigma is like any other.
        plain = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        packed = self[run] = b"".join(map(self.encode_word, self.word.findall(plain)))
        return packed

    def forget(self) -> None:
        """Free what the encodings take up; the process may go on to other work."""
        self.clear()
        self.words.clear()

    def encode_word(self, word: str) -> bytes:
        packed = self.words.get(word)
        if packed is None:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            packed = self.words[word] = struct.pack(f"<{len(ids := self.merge(word))}I", *ids)
        return packed

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        raw = word.encode()
        symbols = [*map(self.inner.__getitem__, raw), -1]  # -1 merges with nothing
        end = len(raw)
        symbols[end - 1] = self.last[raw[-1]]
        before, after = [*range(-1, end)], [*range(1, end + 2)]
        rank_of, pairs = self.ranks.get, self.pairs
        # An entry is the merge's rank, then its place, in one number.
        queue = [r + i for i, pair in enumerate(pairwise(symbols)) if (r := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            rank, left = divmod(heappop(queue), PLACES)
            a, b, merged = pairs[rank]
            right = after[left]
            if symbols[left] != a or symbols[right] != b:
                continue  # stale
            symbols[left], symbols[right] = merged, -1
            right = after[left] = after[right]
            before[right] = left
            if (r := rank_of((merged, symbols[right]))) is not None:
                heappush(queue, r + left)
            left = before[left]
            if left >= 0 and (r := rank_of((symbols[left], merged))) is not None:
                heappush(queue, r + left)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        packed = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                packed.append(struct.pack("<I", self.special[part]))
            else:  # no word holds white space
                packed += map(self.__getitem__, part.replace("\n", " ").split(" "))
        return b"".join(packed)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings one after another, parted by spaces as the file asks for."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> Vocabulary:
    """One for each Python process."""
    return Vocabulary(spec)


class Codec:
    """Encodes and decodes text columns; the driver reads the file, tasks get its content."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._spec = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of each text; a null or empty text has none. Special tokens aren't added."""
        return self._encoded(text, _IDS, lambda vocabulary, packed: _id_lists(packed))

    def round_trip(self, text: Column) -> Column:
        """``struct<ids, ids_sha256, decoded>`` of each text: as encoding and then decoding, in one pass.

        The digest is of the ids as little-endian unsigned 32-bit integers, in lower-case hex.
        """

        def both(vocabulary: Vocabulary, packed: list[bytes]) -> pa.Array:
            digests = [hashlib.sha256(p).hexdigest() for p in packed]
            texts = [vocabulary.decode(np.frombuffer(p, "<u4")) for p in packed]
            return pa.StructArray.from_arrays([_id_lists(packed), pa.array(digests, pa.string()), pa.array(texts, pa.string())], fields=list(_ROUND_TRIP))

        return self._encoded(text, _ROUND_TRIP, both)

    def _encoded(self, text: Column, kind: pa.DataType, result: Callable[[Vocabulary, list[bytes]], pa.Array]) -> Column:
        """Apply ``result`` to the packed ids of each block of texts."""
        spec = self._spec

        @F.arrow_udf(_SQL_TYPES[kind])
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _vocabulary(spec.value)
            try:
                for texts in batches:
                    yield by_block(lambda part: result(vocabulary, [vocabulary.encode(t) if t else b"" for t in part.to_pylist()]), texts, kind)
            finally:
                vocabulary.forget()

        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of each list of token ids; null ids give an empty text."""
        spec = self._spec

        @F.arrow_udf("string")
        def text(lists: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(spec.value)
            return pa.array([vocabulary.decode(x) for x in id_arrays(lists)], pa.string())

        return text(ids)


def _id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), "<i4"))


def id_arrays(lists: pa.Array) -> list[np.ndarray]:
    """Each row's ids as an array, null as none."""
    lists = lists.fill_null([]) if lists.null_count else lists
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
