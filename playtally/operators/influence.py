"""Influence of users: who draws replies from users who themselves draw many replies.

A user passes ``damping`` of their influence on to the users they replied to, in
proportion to the number of replies; the rest, and all influence of users who never
reply, is spread evenly over everyone. Because every user gets the same even share, that
share only scales the result: it is enough to start with one unit per user, to pass it on
again and again, to add up what arrives, and to divide by the total at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .replies import unique_messages

#: Times that influence is passed on between two stored states.
STEPS = 8


def counted_replies(messages: DataFrame) -> DataFrame:
    """``sender, receiver, replies`` over replies to earlier messages of other users."""
    unique = unique_messages(messages)
    parents = unique.where(F.col("user_id").isNotNull()).select(
        F.col("message_id").alias("_parent"), F.col("user_id").alias("receiver"))
    replies = unique.where(F.col("user_id").isNotNull() & (F.col("in_response_to") < F.col("message_id")))
    return (replies.join(parents, F.col("in_response_to") == F.col("_parent"))
            .where(F.col("user_id") != F.col("receiver"))
            .groupBy(F.col("user_id").alias("sender"), "receiver").agg(F.count(F.lit(1)).alias("replies")))


def passed_on(state: DataFrame, passing: DataFrame) -> DataFrame:
    """``user_id, moving, total`` after everyone has passed on what has just arrived.

    The links stay distributed. Their files are so small that Spark would otherwise gather
    them on the driver and broadcast them, once for each step."""
    return (state.join(passing.hint("merge"), F.col("user_id") == F.col("sender"))
            .groupBy(F.col("receiver").alias("user_id"))
            .agg(F.sum(F.col("moving") * F.col("share")).alias("moving"),
                 F.sum(F.col("total") * F.col("keep")).alias("_kept"))
            .select("user_id", "moving", (F.col("_kept") + F.col("moving")).alias("total")))


def user_influence(messages: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``user_id, replies_received, influence`` of all users who made or received a counted reply.

    Passing on stops when what is still on its way could change all influences together
    by less than ``tolerance``."""
    links = stored(counted_replies(messages), "reply-links")
    received = links.groupBy(F.col("receiver").alias("user_id")).agg(F.sum("replies").alias("replies_received"))
    users = stored(links.select(F.col("sender").alias("user_id")).distinct().join(received, "user_id", "full")
                   .select("user_id", F.coalesce("replies_received", F.lit(0).cast("long")).alias("replies_received")), "users")
    made = links.groupBy("sender").agg(F.sum("replies").alias("_made"))
    shares = links.join(made, "sender").select(
        "sender", "receiver", (damping * F.col("replies") / F.col("_made")).alias("share"), F.lit(0.0).alias("keep"))
    # Each user also hands what has arrived so far on to themselves.
    own = users.select(F.col("user_id").alias("sender"), F.col("user_id").alias("receiver"),
                       F.lit(0.0).alias("share"), F.lit(1.0).alias("keep"))
    passing = stored(shares.unionByName(own), "shares")
    state = users.select("user_id", F.lit(1.0).alias("moving"), F.lit(1.0).alias("total"))
    while True:
        for _ in range(STEPS):
            state = passed_on(state, passing)
        state = stored(state, "influence")
        moving, total = state.agg(F.sum("moving"), F.sum("total")).first()
        if not total or moving * damping / (1 - damping) <= tolerance * total:
            break
    return state.join(users, "user_id").select("user_id", "replies_received",
                                               (F.col("total") / F.lit(total)).alias("influence"))
