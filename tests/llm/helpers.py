"""Small documents that the tests of this folder share."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string, rank int"

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

#: Made up for the tests: odd texts that every operator must take.
ODD_TEXTS = [None, "", "  \n\t ", "a", "a b", "é" * 60, "word " * 3000, "<|endoftext|> <s> ▁x  ▁▁y", "\x00 nul\x85 x",
             "日本語 テスト。 abc def", "tab\tand\x0bmore\r\nlines\n\nlines\n\nlines"]


def documents(spark, texts, ids=None, sources=None):
    """A documents table, with two more columns whose names operators use inside."""
    rows = [(i if ids is None else ids[i], text, "en", sources[i] if sources else f"s{i % 3}", len(text or ""), "k", 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts twice, under a repeated id and a null id as well."""
    texts = [*ODD_TEXTS, *ODD_TEXTS, "same row", "same row", "no id"]
    return documents(spark, texts, [*range(len(texts) - 3), 900, 900, None], [None, "s"] * 12 + ["s"])
