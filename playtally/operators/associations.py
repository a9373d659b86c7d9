"""Words that often occur in the same message, and how much more often than chance.

Rare words can be in no frequent pair, so they are dropped before any pair is formed.
That leaves at most ``least_share`` ** -1 times the mean number of words per message,
however many messages there are. Pairs are formed within each message and counted with
partial counts, so a very common word meets the others in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import STOP_WORDS, tokens
from ..session import stored
from .common import distinct_by


def word_associations(messages: DataFrame, one_in: int = 1000, stop_words=STOP_WORDS) -> DataFrame:
    """``word_a, word_b, together, lift`` of word pairs in at least one of ``one_in`` messages.

    ``together`` counts messages with both words; ``lift`` is that number divided by the
    one expected if the words were independent. Copies of a message count once."""
    texts = distinct_by(messages.where(F.col("text").isNotNull()), "message_id", ["text"])
    sets = stored(texts.select("message_id", F.array_distinct(tokens(F.col("text"), stop_words)).alias("words")), "word-sets")
    total = sets.count()
    words = sets.select("message_id", F.explode("words").alias("word"))
    common = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * one_in >= total), "common-words")
    left = (words.join(common.select("word"), "word").groupBy("message_id")
            .agg(F.array_sort(F.collect_list("word")).alias("words")).where(F.size("words") > 1))
    pairs = left.select("words", F.posexplode("words").alias("at", "word_a")).select(
        "word_a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("word_b"))
    frequent = (pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("together"))
                .where(F.col("together") * one_in >= total))
    for side in ("a", "b"):
        frequent = frequent.join(common.select(F.col("word").alias(f"word_{side}"), F.col("n").alias(f"_{side}")), f"word_{side}")
    lift = F.col("together").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))
    return frequent.select("word_a", "word_b", "together", lift.alias("lift"))
