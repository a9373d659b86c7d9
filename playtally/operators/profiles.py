"""One profile per user from both logs: play, wins, messages and the bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .billing import sender_bills
from .games import END

#: Recipients that are no users.
AUDIENCES = ("all", "subscribers", "self")


def user_profiles(events: DataFrame, messages: DataFrame) -> DataFrame:
    """``user_id, games, finished, wins, sent, received, amount`` of everyone who occurs as
    player, sender or direct recipient; repeated rows count again.

    Each log is first reduced to one row per user, so only these rows are brought together."""
    played = events.where(F.col("game_id").isNotNull() & F.col("user_id").isNotNull())
    ended = F.col("action_type") == END
    # Distinct games per user in two steps, so that a very active player is spread over their games.
    play = (played.groupBy("user_id", "game_id")
            .agg(F.count_if(ended).alias("finished"), F.count_if(ended & (F.col("game_status") == "WIN")).alias("wins"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("games"), F.sum("finished").alias("finished"),
                                    F.sum("wins").alias("wins")))
    sent = (messages.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count("text").alias("sent")))
    received = (messages.where(F.col("recipient").isNotNull() & ~F.col("recipient").isin(*AUDIENCES))
                .groupBy(F.col("recipient").alias("user_id")).agg(F.count(F.lit(1)).alias("received")))
    bills = sender_bills(messages).select("user_id", "amount")
    counts = {"games": play, "finished": play, "wins": play, "sent": sent, "received": received, "amount": bills}
    tables = [play, sent, received, bills]
    columns = {name: next(t for t in tables if name in t.columns).schema[name].dataType for name in counts}
    rows = None
    for table in tables:
        wide = table.select("user_id", *[F.col(c) if c in table.columns else F.lit(None).cast(t).alias(c)
                                         for c, t in columns.items()])
        rows = wide if rows is None else rows.unionByName(wide)
    return rows.groupBy("user_id").agg(*[F.coalesce(F.max(c), F.lit(0).cast(t)).alias(c) for c, t in columns.items()])
