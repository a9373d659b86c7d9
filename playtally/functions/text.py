"""Tokenizer of message text.

Text is split at the space character only (tabs and newlines do not
split), every character but ASCII letters and digits is deleted from each
piece, empty pieces are dropped and the rest is lower-cased. Stop words
are tested after stripping and before lower-casing, so ``The`` survives
as ``the`` while ``I`` is dropped and ``i`` kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words of the per-sender word report, compared case-sensitively.
STOP_WORDS = ("a", "the", "in", "on", "I", "he", "she", "it", "there", "is")

# Everything that is neither a word character nor the one piece separator.
NON_WORD_OR_SPACE = "[^a-zA-Z0-9 ]"


def stripped_pieces(text: Column) -> Column:
    """The stripped pieces of ``text`` (array<string>, empty pieces kept).

    Only U+0020 separates pieces, so deleting every other non-word character
    from the whole text before splitting gives the same pieces as stripping
    each piece after splitting, with one regex pass per text."""
    return F.split(F.regexp_replace(text, NON_WORD_OR_SPACE, ""), " ", -1)


def is_stop_word(stripped: Column, stop_words=STOP_WORDS) -> Column:
    return stripped.isin(list(stop_words))


def tokens(text: Column, stop_words=None) -> Column:
    """array<string> of the words of ``text``; drops ``stop_words`` if given."""
    stripped = stripped_pieces(text)
    if stop_words:
        kept = F.filter(stripped, lambda s: (s != "") & ~s.isin(list(stop_words)))
    else:
        kept = F.filter(stripped, lambda s: s != "")
    return F.transform(kept, F.lower)
