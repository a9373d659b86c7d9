"""Snapshot upserts: order-free, idempotent per batch id, readable meanwhile."""

from playtally.operators import words
from playtally.plans import upsert

from .helpers import bag, message_log

LOG = [
    '{"game":1,"user":"a","action":{"actionType":"Move","actionNumber":2,"pointsAdded":-7}}',
    '{"game":1,"user":"a","action":{"actionType":"specialMove","actionNumber":3,"pointsAdded":2}}',
    '{"game":2,"user":"b","action":{"actionType":"gameStart","actionNumber":1}}',
    '{"game":3,"user":"c","action":{"actionType":"Move","actionNumber":2,"pointsAdded":4}}',
]


def test_word_counts_merge(spark, tmp):
    msgs = message_log(spark, [(1, "u", "public", "all", None, "a b b"), (2, "u", "public", "all", None, "b c")])
    upsert.upsert_word_counts(spark, tmp, "x", msgs.where("message_id = 2"))
    snapshot = upsert.read_table(spark, tmp, upsert.WORD_COUNT_SCHEMA).collect()
    upsert.upsert_word_counts(spark, tmp, "y", msgs.where("message_id = 1"))
    assert bag(upsert.read_table(spark, tmp, upsert.WORD_COUNT_SCHEMA)) == bag(words.word_counts(msgs))
    assert sorted(tuple(r) for r in snapshot) == [("b", 1), ("c", 1)]


def test_readers_keep_their_snapshot_while_a_merge_runs(spark, tmp):
    msgs = message_log(spark, [(1, "u", "public", "all", None, "a"), (2, "u", "public", "all", None, "a b")])
    upsert.upsert_word_counts(spark, tmp, "first", msgs.where("message_id = 1"))
    opened = upsert.read_table(spark, tmp, upsert.WORD_COUNT_SCHEMA)
    upsert.upsert_word_counts(spark, tmp, "second", msgs.where("message_id = 2"))
    assert sorted(tuple(r) for r in opened.collect()) == [("a", 1)]
    latest = upsert.read_table(spark, tmp, upsert.WORD_COUNT_SCHEMA)
    assert sorted(tuple(r) for r in latest.collect()) == [("a", 2), ("b", 1)]
