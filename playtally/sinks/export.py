"""Export the landed logs as JSON Lines under their wire field names.

Absent (null) fields are omitted, and a null ``action`` or ``location`` is
left out whole, so reading the lines back with the wire schema gives the
landed rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import REFUSE, write_json_lines


def game_wire_struct() -> Column:
    """Wire-shaped struct of a flat game row (see ``schemas.GAME_WIRE``)."""
    location = F.when(F.col("x").isNotNull() | F.col("y").isNotNull(),
                      F.struct(F.col("x"), F.col("y")))
    action = F.when(F.col("has_action"), F.struct(
        F.col("action_type").alias("actionType"), F.col("action_number").alias("actionNumber"),
        F.col("points_added").alias("pointsAdded"), F.col("points"),
        location.alias("location"), F.col("special_move").alias("move"),
        F.col("game_status").alias("gameStatus")))
    return F.struct(F.col("game_id").alias("game"), F.col("user_id").alias("user"),
                    action.alias("action"))


def message_wire_struct() -> Column:
    return F.struct(F.col("message_id").alias("messageId"), F.col("user_id").alias("user"),
                    F.col("status"), F.col("recipient").alias("recepient"),
                    F.col("in_response_to").alias("in-response"), F.col("text"))


def game_log_lines(events: DataFrame) -> DataFrame:
    """``seq, line``: one JSON object per landed game row, repeats kept."""
    return events.select("seq", F.to_json(game_wire_struct()).alias("line"))


def message_lines(messages: DataFrame) -> DataFrame:
    """``message_id, line``: one JSON object per landed message, repeats kept."""
    return messages.select("message_id", F.to_json(message_wire_struct()).alias("line"))


def export_game_log(events: DataFrame, path: str, mode: str = REFUSE) -> None:
    write_json_lines(events.select(game_wire_struct().alias("r")).select("r.*"), path, mode)


def export_messages(messages: DataFrame, path: str, mode: str = REFUSE) -> None:
    write_json_lines(messages.select(message_wire_struct().alias("r")).select("r.*"), path, mode)


def write_flat_game_actions(events: DataFrame, path: str, mode: str = REFUSE) -> None:
    """Store the flat game table as Parquet for reuse by later jobs."""
    from ..schemas import LANDED_GAME_COLUMNS
    events.select(*LANDED_GAME_COLUMNS).write.mode(mode).parquet(path)
