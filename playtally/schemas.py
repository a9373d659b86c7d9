"""Schemas of the two logs, on the wire and as flat tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])

ACTION = T.StructType([
    T.StructField("actionType", T.StringType()),
    T.StructField("actionNumber", T.IntegerType()),
    T.StructField("pointsAdded", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("location", LOCATION),
    T.StructField("move", T.StringType()),
    T.StructField("gameStatus", T.StringType()),
])

# A game event as written by the game service.
GAME_WIRE = T.StructType([
    T.StructField("game", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("action", ACTION),
])

# A message as written by the message service ("recepient" is the wire spelling).
MESSAGE_WIRE = T.StructType([
    T.StructField("messageId", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("recepient", T.StringType()),
    T.StructField("in-response", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Flat game-action columns used by every game operator. ``has_action``
# tells a row whose whole action object is missing from one whose action
# fields are merely null.
GAME_FLAT_COLUMNS = [
    "seq", "game_id", "user_id", "has_action", "action_type", "action_number",
    "points_added", "points", "x", "y", "special_move", "game_status",
]

LANDED_GAME_COLUMNS = [
    "seq", "game_id", "user_id", "action_type", "action_number", "points_added",
    "points", "x", "y", "special_move", "game_status",
]

MESSAGE_FLAT_COLUMNS = [
    "message_id", "user_id", "status", "recipient", "in_response_to", "text",
]
