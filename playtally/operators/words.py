"""Word reports over message text (tokens as in ``functions.text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import STOP_WORDS, is_stop_word, stripped_pieces
from .common import dealt_out, top_with_ties, with_positions


#: Messages whose words one task counts by message.
TASK_MESSAGES = 1 << 15


def message_words(messages: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """One row per token occurrence: piece number (empty pieces counted),
    lower-cased word and whether the stripped piece is a stop word."""
    stripped = (messages.where(F.col("text").isNotNull())
                .select("message_id", "user_id",
                        F.posexplode(stripped_pieces(F.col("text"))).alias("piece", "_stripped"))
                .where(F.col("_stripped") != ""))
    return stripped.select("message_id", "user_id", F.col("piece").cast("int").alias("piece"),
                           F.lower("_stripped").alias("word"),
                           is_stop_word(F.col("_stripped"), stop_words).alias("is_stop"))


def words(messages: DataFrame, stop_words=None, keep: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """``keep`` columns and ``word``, one row per token occurrence of messages
    with text. The text is stripped once, then its pieces are exploded, so
    filtering and lower-casing run as plain code-generated expressions."""
    exploded = (messages.where(F.col("text").isNotNull())
                .select(*keep, F.explode(stripped_pieces(F.col("text"))).alias("_stripped"))
                .where(F.col("_stripped") != ""))
    if stop_words:
        exploded = exploded.where(~is_stop_word(F.col("_stripped"), stop_words))
    return exploded.select(*keep, F.lower("_stripped").alias("word"))


def word_counts(messages: DataFrame) -> DataFrame:
    """Occurrences of every word, no stop words removed; partial counts per
    task keep a hot word from overloading one reducer."""
    return words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def rank_words(counts: DataFrame) -> DataFrame:
    """``position, n, word`` by descending count, ties by word in byte order."""
    ranked = with_positions(counts, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("position", "n", "word").orderBy("position")


def popular_words(messages: DataFrame) -> DataFrame:
    return rank_words(word_counts(messages))


def sender_top_words(messages: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Each sender's most frequent non-stop words, every tie kept, joined in
    byte order with ", ". Counts are combined per (sender, word) first, so
    the per-sender step only sees one row per distinct word."""
    counts = (words(messages.where(F.col("user_id").isNotNull()), stop_words)
              .groupBy("user_id", "word").agg(F.count(F.lit(1)).alias("n")))
    return (top_with_ties(counts, ["user_id"], "n").groupBy("user_id")
            .agg(F.array_join(F.array_sort(F.collect_list("word")), ", ").alias("words"),
                 F.max("n").alias("n")))


def sender_vocabulary(messages: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Per sender: token occurrences and distinct words (stop words excluded);
    senders whose texts give no token get 0 and 0."""
    exploded = (messages.where(F.col("user_id").isNotNull() & F.col("text").isNotNull())
                .select("user_id", F.explode(stripped_pieces(F.col("text"))).alias("_stripped")))
    s = F.col("_stripped")
    word = F.when((s != "") & ~is_stop_word(s, stop_words), F.lower(s))
    per_word = (exploded.select("user_id", word.alias("word"))
                .groupBy("user_id", "word").agg(F.count("word").alias("_n")))
    return per_word.groupBy("user_id").agg(F.sum("_n").alias("tokens"),
                                           F.count("word").alias("distinct_words"))


def word_message_frequency(messages: DataFrame) -> DataFrame:
    """Per word: distinct messages containing it and occurrences in them.
    De-duplication by message id and the per-message count share one
    exchange (both cluster by message id)."""
    texts = messages.where(F.col("text").isNotNull()).select("message_id", "text")
    unique = dealt_out(texts, messages, "message_id", task_rows=TASK_MESSAGES).distinct()
    per_message = (words(unique, keep=("message_id",))
                   .groupBy("message_id", "word").agg(F.count(F.lit(1)).alias("_n")))
    return per_message.groupBy("word").agg(F.count(F.lit(1)).alias("messages"),
                                           F.sum("_n").alias("occurrences"))


def approx_top_words(messages: DataFrame, support: float = 0.001, slack: float = 0.25) -> DataFrame:
    """Heavy hitters: words above ``support`` of all tokens.

    Counts come from one map-side-combined aggregation, and the token total
    reuses its exchange, so the log is read once; the distributed count is
    exact, so every estimate is within any error bound. Words are
    reported above ``support * (1 - slack)`` of the token total, which keeps
    every word above the support and none far below it.
    """
    counts = word_counts(messages)
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") > total * (support * (1 - slack)))
            .select("word", F.col("n").cast("double").alias("n_estimate")))
