"""Words and per-row access shared by the operators on documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are the longest runs without space, tab, line feed, vertical tab,
#: form feed and carriage return; Python's ``bytes.split()`` gives the same.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """The words of a text as an array; null for a null text."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_count(text: str | Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
