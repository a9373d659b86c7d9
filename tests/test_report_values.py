"""Expected rows, worked out by hand, of counting reports over small made-up logs.

Both logs hold a repeated row, nulls and values in the wrong case."""

import pytest

from playtally.operators import audience, billing, games, words
from playtally.schemas import GAME_WIRE
from playtally.sinks import export
from playtally.sources.tables import flatten_game_actions

from .helpers import bag, game_log, message_log

FIRST_MOVE = ('{"seq":0,"game":1,"user":"u1","action":{"actionType":"Move","actionNumber":2,"pointsAdded":5,'
              '"points":5,"location":{"x":3,"y":4}}}')
LOG = [
    FIRST_MOVE,
    FIRST_MOVE,
    '{"game":1,"user":"u1","action":{"actionType":"specialMove","actionNumber":3,"pointsAdded":4,"move":"Clear"}}',
    '{"game":1,"user":"u1","action":{"actionType":"gameEnd","actionNumber":9,"points":50,"gameStatus":"WIN"}}',
    '{"game":2,"user":"u1","action":{"actionType":"gameEnd","actionNumber":9,"points":-3,"gameStatus":"win"}}',
    '{"game":3,"user":"u2","action":{"actionType":"gameStart","actionNumber":1}}',
    '{"game":4,"user":"u2","action":{"actionType":"gameEnd","actionNumber":12,"gameStatus":"LOSS"}}',
    '{"user":"u2","action":{"actionType":"Move","actionNumber":2,"location":{"x":1,"y":1}}}',
    '{"game":3,"user":"u2","action":{"actionType":"specialMove","actionNumber":2,"move":"Clear"}}',
    '{"game":5,"user":"u3"}',
    '{"game":3,"user":"u2","action":{"actionType":"move","actionNumber":3,"pointsAdded":1,"location":{"x":3,"y":4}}}',
]
MESSAGES = [
    (1, "a", "public", "all", None, "Hi hi all"),
    (1, "a", "public", "all", None, "Hi hi all"),
    (2, "b", "private", "a", 1, "yyyyyyyyyyy hi"),
    (3, "b", "Public", "self", None, None),
    (4, None, "private", "a", 2, "hi"),
]
MESSAGE_REPORTS = {
    "prices": (billing.message_price_distribution, "cents messages total_cents", [(6, 3, 18), (7, 1, 7)]),
    "words": (words.word_message_frequency, "word messages occurrences",
              [("hi", 3, 4), ("all", 1, 1), ("yyyyyyyyyyy", 1, 1)]),
    "senders": (audience.sender_activity, "user_id messages distinct_messages replies public protected private direct",
                [("a", 2, 1, 0, 2, 0, 0, 0), ("b", 2, 2, 1, 0, 0, 1, 1)]),
    "inbox": (audience.recipient_inbox, "recipient messages senders", [("a", 2, 1)]),
    "reply_rates": (audience.reply_rate_by_status, "status messages replies reply_rate",
                    [("public", 2, 0, 0.0), ("private", 2, 2, 1.0), ("Public", 1, 0, 0.0)]),
    "repeated_messages": (audience.duplicate_messages, "message_id copies", [(1, 2)]),
}


@pytest.mark.parametrize("name", MESSAGE_REPORTS)
def test_message_reports(spark, name):
    report, columns, rows = MESSAGE_REPORTS[name]
    assert sorted(bag(report(message_log(spark, MESSAGES)), columns.split()).elements(), key=repr) == sorted(rows, key=repr)


def test_exported_games_read_back_as_the_same_rows(spark, tmp):
    log = game_log(spark, LOG)
    export.export_game_log(log, tmp + "/json")
    columns = [c for c in log.columns if c != "seq"]
    back = spark.read.schema(GAME_WIRE).json(tmp + "/json").selectExpr("*", "0L AS seq")
    assert bag(flatten_game_actions(back), columns) == bag(log, columns)
