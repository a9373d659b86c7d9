"""A stored search index of the message log: which messages contain a word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens
from .common import distinct_by, running_aggregate

BLOCK = 1000
#: Message ids per bucket of the numbering, as a power of two; a common word is numbered by many tasks.
ID_BUCKET_BITS = 16


def word_blocks(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, block, messages, first_id, last_id, message_ids``: the messages containing a
    word, by id, in blocks of ``block``; only a word's last block may be shorter."""
    texts = distinct_by(messages.where(F.col("text").isNotNull()), "message_id", ["text"])
    places = texts.select("message_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("word"))
    numbered = running_aggregate(places, ["word"], ["message_id"], F.shiftright("message_id", ID_BUCKET_BITS),
                                 F.lit(1), "number")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("message_id")), lambda i: i.cast("string")), " ")
    return numbered.groupBy("word", F.floor((F.col("number") - 1) / block).alias("block")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"), ids.alias("message_ids"))


def write_index(messages: DataFrame, path: str, block: int = BLOCK, mode: str = "errorifexists") -> DataFrame:
    """Store the index sorted by word, so that a search reads only the row groups of its words."""
    word_blocks(messages, block).repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.mode(
        mode).parquet(path)
    return messages.sparkSession.read.parquet(path)


def find_messages(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """``message_id`` of the messages that contain all given words, from the stored index alone."""
    wanted = sorted({w.lower() for w in words})
    if not wanted:
        raise ValueError("no words to search for")
    blocks = spark.read.parquet(path).where(F.col("word").isin(wanted))
    ids = blocks.select("word", F.explode(F.split("message_ids", " ").cast("array<long>")).alias("message_id"))
    found = [ids.where(F.col("word") == word).select("message_id") for word in wanted]
    return reduce(lambda a, b: a.join(b, "message_id"), found)
