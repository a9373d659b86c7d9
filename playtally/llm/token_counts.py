"""Token counts of a subword model, without building the tokens of most words.

The text is cut before every run of spaces, where no vocabulary entry reaches
across, so the pieces can be counted on their own. On the driver, every vocabulary
entry is encoded alone once; those that stay whole are known to be one token.
Pieces that match one are counted by lookup, and only the rest are merged by the
model, once for each different piece that a task meets.

Edge cases: a null or empty text has no tokens; spaces alone are tokens like
others; strings that look like control tokens are ordinary text. Rows that share an
id are counted one by one and extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

SPACE_MARK = "▁"
PIECE = re.compile(" +[^ ]*")
#: Different pieces remembered by a task before it starts afresh, and the longest of them;
#: text without spaces is a single piece. Both bound memory only.
REMEMBERED, LONGEST = 500_000, 64


@lru_cache(maxsize=2)
def _model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def whole_tokens(proto: bytes) -> list[str]:
    """Pieces (a space and what follows) that the model encodes as exactly one token.

    Raises ValueError for a vocabulary with an entry that goes on after a space,
    since texts could then not be counted piece by piece."""
    model = _model(proto)
    entries = [model.id_to_piece(i) for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if any(SPACE_MARK in entry.lstrip(SPACE_MARK) for entry in entries):
        raise ValueError("the vocabulary has entries that reach across spaces")
    starts = [entry.replace(SPACE_MARK, " ") for entry in entries if entry.startswith(SPACE_MARK)]
    return [s for s in starts if s == " " or len(model.encode(s[1:])) == 1]


class PieceCosts(dict):
    """Tokens of each piece; a piece not met before is merged by the model."""

    def __init__(self, proto: bytes, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model = _model(proto)

    def __missing__(self, piece: str) -> int:
        cost = len(self.model.encode(piece[1:]))
        if len(piece) <= LONGEST:
            self[piece] = cost
        return cost

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, PIECE.findall(" " + text.replace(SPACE_MARK, " "))))


def token_counts(documents: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    spark = documents.sparkSession
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        proto = file.read()
    shared = spark.sparkContext.broadcast((proto, whole_tokens(proto)))
    ship_package(spark)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        costs = PieceCosts(*shared.value)
        for batch in texts:
            if len(costs) > REMEMBERED:
                costs = PieceCosts(*shared.value)
            yield pd.Series([costs.count(text) for text in batch], dtype="int64")

    counted = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                               count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
