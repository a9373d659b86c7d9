"""Sender, recipient and visibility reports of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import distinct_by

# Audience keywords of the recipient field; anything else names a user.
AUDIENCE_KEYWORDS = ("all", "subscribers", "self")
VISIBILITIES = ("public", "protected", "private")


def is_direct(recipient):
    return recipient.isNotNull() & ~recipient.isin(*AUDIENCE_KEYWORDS)


def recipient_kind(recipient):
    return (F.when(recipient.isin(*AUDIENCE_KEYWORDS), recipient)
            .when(recipient.isNotNull(), F.lit("user")))


def sender_activity(messages: DataFrame) -> DataFrame:
    """Per sender: messages, distinct messages, replies, per visibility and direct."""
    status = F.col("status")
    return (messages.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("message_id").alias("distinct_messages"),
        F.count("in_response_to").alias("replies"),
        *[F.count_if(status == v).alias(v) for v in VISIBILITIES],
        F.count_if(is_direct(F.col("recipient"))).alias("direct")))


def recipient_inbox(messages: DataFrame) -> DataFrame:
    """Per directly addressed user: distinct messages and distinct senders."""
    return (messages.where(is_direct(F.col("recipient"))).groupBy("recipient").agg(
        F.countDistinct("message_id").alias("messages"),
        F.countDistinct("user_id").alias("senders")))


def reply_rate_by_status(messages: DataFrame) -> DataFrame:
    """Share of messages that are replies, per status as written."""
    return (messages.groupBy("status").agg(F.count(F.lit(1)).alias("messages"),
                                           F.count("in_response_to").alias("replies"))
            .withColumn("reply_rate", F.col("replies") / F.col("messages")))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their number of copies."""
    return (messages.groupBy("message_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def audience_violations(messages: DataFrame) -> DataFrame:
    """Protected messages to ``all``; private ones to ``all`` or ``subscribers``.
    Filtering before de-duplication keeps the shuffle to the offending rows."""
    status, recipient = F.col("status"), F.col("recipient")
    bad = (((status == "protected") & (recipient == "all"))
           | ((status == "private") & recipient.isin("all", "subscribers")))
    return distinct_by(messages.where(bad), "message_id", ["user_id", "status", "recipient"])


def audience_mix(messages: DataFrame) -> DataFrame:
    """Recipient kinds within each status, their share and whether allowed.
    The share window runs over the aggregated (status, kind) rows only."""
    kind = recipient_kind(F.col("recipient"))
    counts = messages.groupBy("status", kind.alias("recipient_kind")).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("status"))
    k, s = F.col("recipient_kind"), F.col("status")
    allowed = (F.when(k.isNull(), F.lit(None).cast("boolean"))
               .when(s == "public", F.lit(True))
               .when(s == "protected", k != "all")
               .when(s == "private", k.isin("user", "self")))
    return counts.select("status", "recipient_kind", "n", share.alias("share"), allowed.alias("allowed"))
