"""Repair of the landed game log: one spelling per value, gaps filled, outcomes by rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import distinct_by
from .games import END, MOVE, SPECIAL, START, outcome_rule
from .sequence import MAX_DELTA, in_game

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REQUIRED = ("game_id", "action_number", "action_type")
COLUMNS = ["game_id", "user_id", "action_type", "action_number", "points_added", "points", "x", "y",
           "special_move", "game_status"]


def cleaned(value: Column) -> Column:
    """Without white space at the ends, ASCII letters in lower case."""
    return F.translate(F.trim(value, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def checked_actions(events: DataFrame) -> DataFrame:
    """Every log row once, with ``repairable``: whether game, action number and type are known."""
    known = F.lit(True)
    for column in REQUIRED:
        known = known & F.col(column).isNotNull()
    return distinct_by(events, "seq", COLUMNS).withColumn("repairable", known)


def clean_actions(rows: DataFrame) -> DataFrame:
    """Repaired rows of a game log whose games, numbers and types are known.

    Points added that are missing or out of range are what the recorded totals say.
    A missing total goes on from the last recorded one: each recorded total starts a
    segment of the game, and what was added since is summed up within it."""
    kind = F.lit(SPECIAL)
    for name in (START, MOVE, END):
        kind = F.when(cleaned(F.col("action_type")) == name.lower(), name).otherwise(kind)
    user = F.coalesce(cleaned(F.col("user_id")), F.min(cleaned(F.col("user_id"))).over(Window.partitionBy("game_id")))
    typed = rows.repartition("game_id").withColumns({"action_type": kind, "user_id": user})

    before = F.when(F.coalesce(F.lag("action_type").over(in_game()), F.lit(START)) == START, 0).otherwise(
        F.lag("points").over(in_game()))
    added = F.when(F.col("points_added").between(-MAX_DELTA, MAX_DELTA), F.col("points_added")).otherwise(
        F.col("points") - before)
    added = F.when(F.col("action_type").isin(MOVE, SPECIAL), added.cast("int"))
    upto = in_game().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_added = typed.withColumns({"points_added": added, "_segment": F.count("points").over(upto)})

    segment = Window.partitionBy("game_id", "_segment")
    since = F.sum(F.when(F.col("points").isNull(), F.col("points_added"))).over(
        segment.orderBy("action_number", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.coalesce(F.max("points").over(segment), F.lit(0)).cast("long")
    filled = with_added.withColumn("points", start + F.coalesce(since, F.lit(0)))
    status = F.when(F.col("action_type") == END, outcome_rule(F.col("points")))
    return filled.withColumn("game_status", status).select("seq", *COLUMNS)
