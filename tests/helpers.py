"""Small builders for hand-made test inputs."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import SparkSession

from playtally.sources.tables import flatten_game_actions, flatten_messages
from playtally.streaming.sources import GAME_ACTIONS_SCHEMA, MESSAGES_SCHEMA


def game_log(spark: SparkSession, lines: list[str]):
    """Flat game actions from JSON Lines in the wire format; seq is the line number."""
    rows = []
    for seq, line in enumerate(lines):
        obj = json.loads(line)
        rows.append({**obj, "seq": obj.get("seq", seq)})
    raw = spark.read.schema(GAME_ACTIONS_SCHEMA).json(
        spark.sparkContext.parallelize([json.dumps(r) for r in rows], 1))
    return flatten_game_actions(raw)


def message_log(spark: SparkSession, rows: list[tuple]):
    """Flat messages from (message_id, user, status, recipient, in_response, text)."""
    return flatten_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA))


def bag(df, columns=None):
    """Rows of ``df`` as a multiset of tuples."""
    if columns:
        df = df.select(*columns)
    return Counter(tuple(r) for r in df.collect())


def as_dict(df, key: str):
    return {r[key]: r.asDict() for r in df.collect()}
