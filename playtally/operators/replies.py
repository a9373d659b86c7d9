"""Reply links, reply threads and reply communities.

Threads follow parent links to a root with pointer doubling: every round
joins each unfinished message with its current ancestor and jumps to that
ancestor's ancestor, so a chain of length L takes about log2(L) rounds.
Communities are the connected components of the user reply graph. The rows of
every round are stored, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .common import distinct_by
from .components import connected_components


def unique_messages(messages: DataFrame) -> DataFrame:
    return distinct_by(messages, "message_id", ["user_id", "in_response_to", "status"])


def reply_links(messages: DataFrame) -> DataFrame:
    """Each reply's parent user and link kind: dangling, self, forward or earlier.
    A hot parent is handled by adaptive skew-join splitting."""
    unique = unique_messages(messages)
    replies = unique.where(F.col("in_response_to").isNotNull()).select("message_id", "in_response_to")
    parents = unique.select(F.col("message_id").alias("_parent_id"),
                            F.col("user_id").alias("parent_user_id"),
                            F.lit(True).alias("_exists"))
    joined = replies.join(parents, replies.in_response_to == parents._parent_id, "left")
    link = (F.when(F.col("_exists").isNull(), "dangling")
            .when(F.col("in_response_to") == F.col("message_id"), "self")
            .when(F.col("in_response_to") > F.col("message_id"), "forward")
            .otherwise("earlier"))
    return joined.select("message_id", "in_response_to", "parent_user_id", link.alias("link"))


def _parent_edges(messages: DataFrame) -> DataFrame:
    """``message_id, user_id, parent`` where parent is an existing, smaller id."""
    links = reply_links(messages).where(F.col("link") == "earlier").select(
        "message_id", F.col("in_response_to").alias("parent"), "parent_user_id")
    return unique_messages(messages).select("message_id", "user_id").join(links, "message_id", "left")


def reply_threads(messages: DataFrame) -> DataFrame:
    """Root and depth of every message by pointer doubling over parent links.

    Each round rereads only the messages that have not reached their root yet;
    finished ones are written once and left alone."""
    nodes = stored(_parent_edges(messages).select(
        "message_id", F.coalesce("parent", "message_id").alias("ptr"),
        F.col("parent").isNotNull().cast("long").alias("depth"),
        F.col("parent").isNull().alias("done")), "threads")
    finished, pending = nodes.where("done"), nodes.where("not done")
    while not pending.isEmpty():
        hop = finished.unionByName(pending).select(
            F.col("message_id").alias("ptr"), F.col("ptr").alias("_ptr"),
            F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        moved = stored(pending.join(hop, "ptr").select(
            "message_id", F.col("_ptr").alias("ptr"),
            (F.col("depth") + F.col("_depth")).alias("depth"),
            F.col("_done").alias("done")), "threads")
        finished = finished.unionByName(moved.where("done"))
        pending = moved.where("not done")
    return finished.select("message_id", F.col("ptr").alias("root_id"), "depth")


def reply_thread_sizes(messages: DataFrame) -> DataFrame:
    """Per root with at least one reply: messages, deepest depth, participants."""
    threads = reply_threads(messages)
    users = unique_messages(messages).select("message_id", "user_id")
    return (threads.join(users, "message_id").groupBy("root_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("depth").alias("max_depth"),
        F.countDistinct("user_id").alias("participants"))
        .where(F.col("messages") > 1))


def user_reply_edges(messages: DataFrame) -> DataFrame:
    """Undirected ``(a, b)`` user pairs, a < b, linked by a reply to an earlier message."""
    edges = _parent_edges(messages).where(
        F.col("user_id").isNotNull() & F.col("parent_user_id").isNotNull()
        & (F.col("user_id") != F.col("parent_user_id")))
    return edges.select(F.least("user_id", "parent_user_id").alias("a"),
                        F.greatest("user_id", "parent_user_id").alias("b")).distinct()


def reply_communities(messages: DataFrame) -> DataFrame:
    """Connected components of the reply graph, labelled by their smallest user."""
    found = stored(connected_components(user_reply_edges(messages), "a", "b"), "communities")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("community"), "size")


def reply_latency(messages: DataFrame) -> DataFrame:
    """Per status of the reply (as written, null a group): replies to an
    existing earlier message, and the smallest, largest and mean distance in
    message ids back to the parent."""
    unique = unique_messages(messages).select("message_id", "status")
    links = reply_links(messages).where(F.col("link") == "earlier")
    gaps = links.join(unique, "message_id").select(
        "status", (F.col("message_id") - F.col("in_response_to")).alias("gap"))
    return gaps.groupBy("status").agg(
        F.count(F.lit(1)).alias("replies"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.avg("gap").alias("mean_gap"))
