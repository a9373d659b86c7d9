"""Byte-level BPE encoding and decoding that reuses content-defined chunks.

A rolling hash over the text chooses where chunks end, so the same passage gives
the same chunks in every document, wherever it starts. A task encodes each chunk
once and looks up its later copies. Encodings cannot simply be put side by side:
the words at a join may merge differently. The join is therefore encoded again,
from the last place in the left chunk to the first in the right one where the
tokenizer always starts a new word; where a chunk has no such place, the stretch
grows on into the next chunk. At these places both encodings agree for certain, so
the result equals that of the whole text.

Segments of well-known Latin text go through tiktoken, which gives the same ids
faster; all others, and the ones with a special token, go through tokenizers.

Edge cases: a null or empty text has no ids; special token strings inside a text
become special ids, as the library does; rows that share an id are encoded one by
one; extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_package
from .rolling import gram_hashes

#: Bytes that decide about a chunk's end, and mean bytes between ends (a power of two).
GRAM, CHUNK = 16, 1024
#: A single space after a visible character and before a letter always starts a word.
WORD_START = re.compile(rb"(?<=[!-~]) (?=[A-Za-z])")
#: Letters up to here have had their classes since early Unicode, so both libraries split alike.
LATIN = re.compile("[\t\n\r -~¡-ɏ]*")
#: Bytes of text remembered by a task before it starts afresh; bounds memory only.
REMEMBERED = 8 << 20
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def segments(data: bytes) -> list[bytes]:
    """Cut ``data`` into chunk interiors and the joins between them."""
    hashes = gram_hashes(np.frombuffer(data, np.uint8), GRAM)
    ends = np.flatnonzero((hashes & np.uint64(CHUNK - 1)) == 0) + GRAM
    cuts, start = [0], 0
    for end in [*ends.tolist(), len(data)]:
        first = WORD_START.search(data, start, end)
        if first:
            last = data.rfind(b" ", start, end)
            while not WORD_START.match(data, last, min(len(data), last + 2)):
                last = data.rfind(b" ", start, last)
            cuts += [first.start(), last] if last > first.start() else [last]
        start = end
    cuts.append(len(data))
    return [data[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with its tokens as bytes: printable characters stand for
    themselves, the other bytes for the characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
            if all(c in byte_of for c in token)}


class ChunkCodec:
    """Encodes and decodes texts; ``tokenizer`` is the content of a tokenizer's JSON file."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer)
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.latin = tiktoken.Encoding("latin", pat_str=PATTERN, mergeable_ranks=byte_ranks(ranks), special_tokens={})
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.size = 0

    def _ids(self, text: str) -> list[int]:
        if LATIN.fullmatch(text) and not any(s in text for s in self.special):
            return self.latin.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text (little-endian unsigned 32-bit), without remembering them."""
        return np.array(self._ids(text or ""), "<u4").tobytes()

    def code(self, segment: bytes) -> tuple[bytes, bytes]:
        """Ids of a segment (little-endian unsigned 32-bit) and the text decoded from them (UTF-8)."""
        found = self.known.get(segment)
        if found is None:
            if self.size > REMEMBERED:
                self.known, self.size = {}, 0
            ids = self._ids(segment.decode())
            back = self.tokenizer.decode(ids, skip_special_tokens=False).encode()
            found = self.known[segment] = (np.array(ids, "<u4").tobytes(), segment if back == segment else back)
            self.size += len(segment)
        return found

    def round_trip(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids and decoded text of a whole text."""
        parts = [self.code(segment) for segment in segments((text or "").encode())]
        return b"".join(p[0] for p in parts), b"".join(p[1] for p in parts)


@lru_cache(maxsize=1)
def shared_codec(tokenizer: str) -> ChunkCodec:
    return ChunkCodec(tokenizer)


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded``: token ids as little-endian unsigned 32-bit integers
    and the text decoded from them as UTF-8, both binary.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    spark = documents.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        shared = spark.sparkContext.broadcast(file.read())
    ship_package(spark)

    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared_codec(shared.value)
        for batch in texts:
            yield pd.DataFrame([codec.round_trip(text) for text in batch], columns=["ids", "decoded"])

    both = F.pandas_udf(coded, "ids binary, decoded binary")
    return (documents.select("doc_id", both.asNondeterministic()("text").alias("coded"))
            .select("doc_id", "coded.ids", "coded.decoded"))


def digests(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 digests of the ids and of the decoded text."""
    return encode(documents, tokenizer_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
