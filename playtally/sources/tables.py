"""Loaders for the landed tables of a folder (one Parquet dataset per table).

Every loader returns the flat column names used by the operators, so the
operators never see wire field names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def flatten_game_actions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat typed columns of a wire-shaped game log (``game, user, action, seq``).

    Values are copied as they are: not trimmed, recased or range-checked.
    A null ``action`` or ``location`` gives nulls in its fields. Columns
    named in ``keep`` are carried along unchanged.
    """
    return raw.select(
        *keep,
        F.col("seq").cast("long").alias("seq"),
        F.col("game").alias("game_id"),
        F.col("user").alias("user_id"),
        F.col("action").isNotNull().alias("has_action"),
        F.col("action.actionType").alias("action_type"),
        F.col("action.actionNumber").alias("action_number"),
        F.col("action.pointsAdded").alias("points_added"),
        F.col("action.points").alias("points"),
        F.col("action.location.x").alias("x"),
        F.col("action.location.y").alias("y"),
        F.col("action.move").alias("special_move"),
        F.col("action.gameStatus").alias("game_status"),
    )


def flatten_messages(raw: DataFrame) -> DataFrame:
    """Flat message columns of a landed message table."""
    return raw.select(
        F.col("message_id"),
        F.col("user").alias("user_id"),
        F.col("status"),
        F.col("recipient"),
        F.col("in_response").alias("in_response_to"),
        F.col("text"),
    )


def game_actions(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_game_actions(read_table(spark, folder, "game_actions"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_messages(read_table(spark, folder, "messages"))


def game_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_records").select("seq", "file_name", "body")


def message_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_records").select("seq", "file_name", "body")


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_count_lines").select("file_name", "line_no", "line")
