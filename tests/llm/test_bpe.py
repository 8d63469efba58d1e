"""Byte-pair encoding gives what the vocabulary's own library gives."""

from __future__ import annotations

import hashlib
import os
import struct
import sys

import tokenizers
from pyspark.sql import functions as F

from devpulse.llm.bpe import Codec, Vocabulary
from tests.llm.cases import odd_rows, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_texts(spark):
    library = tokenizers.Tokenizer.from_file(PATH)
    more = [(50, "It's <|endoftext|>the ΣΑΣ End<|startoftext|>"), (51, "é x y z\x1cq 12½ don't!!"), (52, "İstanbul ﬁ Ǆ")]
    codec = Codec(spark, PATH)
    rows = odd_rows(spark).union(table(spark, more)).select("text", codec.encode(F.col("text")).alias("ids"))
    for text, ids, decoded in rows.select("text", "ids", codec.decode(F.col("ids"))).collect():
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert ids == wanted
        assert decoded == library.decode(wanted, skip_special_tokens=False)
    both = rows.select("text", "ids", codec.decode(F.col("ids")).alias("decoded"), codec.round_trip(F.col("text")).alias("t")).collect()
    for r in both:
        assert (r.t.ids, r.t.decoded) == (r.ids, r.decoded)
        assert r.t.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(r.ids)}I", *r.ids)).hexdigest()


def test_common_characters_one_by_one():
    library = tokenizers.Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        own = Vocabulary(file.read())
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(1, min(sys.maxunicode, 0x3000)) if chr(c).isprintable() or c < 256]
    for text, encoded in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert memoryview(own.encode(text)).cast("I").tolist() == encoded.ids, ascii(text)
