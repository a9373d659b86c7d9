"""Packed sequences hold every token once, in gapless order, without padding."""

import os
import random

import numpy as np
import pytest

from playtally.llm import packing
from tests.llm.helpers import documents, needs_tokenizers, odd_documents


def check(pieces, texts, size, tokenizer):
    """``texts`` are (doc_id, text) of documents with unique ids."""
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append((p.start, bytes(p.ids), p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    assert len(by_document) == len(texts)
    for doc_id, text in texts:
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        at, whole = 0, b""
        for start, ids, tokens in sorted(by_document[doc_id]):
            assert start == at and tokens == len(want) // 4 and ids
            at, whole = at + len(ids) // 4, whole + ids
        assert whole == want
    lengths = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    short = [n for n in lengths if n != size]
    assert len(short) == len(set(short)) and all(0 < n < size and n & (n - 1) == 0 for n in short)


@needs_tokenizers
@pytest.mark.parametrize("size, open_windows, partitions", [(16, 1, 1), (64, 3, 7), (1024, 64, 3)])
def test_every_token_lies_in_one_sequence(spark, size, open_windows, partitions):
    from tokenizers import Tokenizer

    pick = random.Random(size)
    texts = [None, "", "word " * 5000, *[" ".join(pick.choice(["the", "Mix", "été", "42"]) for _ in range(pick.randrange(60)))
                                         for _ in range(200)]]
    table = documents(spark, texts).repartition(partitions)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    check(packing.pack(table, size, open_windows).collect(), list(enumerate(texts)), size, tokenizer)


def test_pieces_go_where_they_fit_best():
    packer = packing.Packer(8, 2)
    piece = lambda name, n: packing.Piece(name, 0, bytes(4 * n), n)
    for name, n in [("a", 5), ("b", 6), ("c", 2), ("d", 3)]:
        packer.add(piece(name, n))
    assert [[p.doc_id for p in w] for w in packer.full] == [["b", "c"], ["a", "d"]]
    packer.add(piece("e", 7))
    packer.add(piece("f", 6))
    packer.add(piece("g", 4))  # fits nowhere: one token completes e, the rest opens a window
    assert [(p.doc_id, p.tokens) for p in packer.full[-1]] == [("e", 7), ("g", 1)]
    assert len(packer.windows) == 2


@needs_tokenizers
def test_odd_and_empty_tables(spark):
    assert packing.pack(documents(spark, [])).count() == 0
    rows = odd_documents(spark)
    pieces = packing.pack(rows).collect()
    assert sum(p.doc_tokens for p in pieces if p.start == 0) == sum(len(p.ids) // 4 for p in pieces)
    assert sum(p.start == 0 for p in pieces) == rows.count()
