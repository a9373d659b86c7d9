"""Streaming jobs over hand-made arrivals, with a stop and restart."""

import json
import os

from pyspark.sql import functions as F

from playtally.operators import games, sequence
from playtally.streaming import jobs, sinks, sources
from playtally.streaming.sources import GAME_ACTIONS_SCHEMA

from .helpers import bag

# Made-up log in seq order: the copy of seq 2 arrives in the next file, a
# late move arrives after the game's end and explains the recorded points.
BATCHES = [
    [(0, '{"game":1,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}'),
     (1, '{"game":1,"user":"p","action":{"actionType":"Move","actionNumber":2,"pointsAdded":5,"points":5,"location":{"x":1,"y":1}}}'),
     (2, '{"game":2,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}')],
    [(2, '{"game":2,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}'),
     (3, '{"game":1,"user":"p","action":{"actionType":"gameEnd","actionNumber":9,"points":12,"gameStatus":"LOSS"}}')],
    [(4, '{"game":1,"user":"p","action":{"actionType":"Move","actionNumber":3,"pointsAdded":7,"points":12,"location":{"x":2,"y":2}}}'),
     (5, '{"game":3,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}')],
]


def _write_batch(spark, inbox, batch):
    rows = [json.dumps({**json.loads(line), "seq": seq}) for seq, line in batch]
    df = spark.read.schema(GAME_ACTIONS_SCHEMA).json(spark.sparkContext.parallelize(rows, 1))
    df.coalesce(1).write.mode("append").parquet(inbox)


def _run(spark, tmp, build, mode):
    inbox, sink, ckpt = (os.path.join(tmp, n) for n in ("inbox", "sink", "ckpt"))
    for i, batch in enumerate(BATCHES):
        _write_batch(spark, inbox, batch)
        stream = build(sources.game_action_stream(spark, inbox, max_files_per_trigger=1))
        sinks.run_stream(stream, sink, ckpt, mode)
    return sink


def _whole_log(spark):
    from playtally.sources.tables import flatten_game_actions
    rows = [json.dumps(json.loads(line) | {"seq": seq}) for b in BATCHES for seq, line in b]
    return flatten_game_actions(spark.read.schema(GAME_ACTIONS_SCHEMA).json(
        spark.sparkContext.parallelize(rows, 1)))


def test_stream_game_states_match_batch_after_restarts(spark, tmp):
    sink = _run(spark, tmp, jobs.stream_game_states, "update")
    got = jobs.joined_game_states(sinks.latest(spark, sink, ["game_id", "user_id", "since"],
                                               jobs.GAME_STATE_OUTPUT + ", batch_id int"))
    expected = games.game_states(_whole_log(spark))
    assert bag(got) == bag(expected.select(*got.columns))
    state = {r.game_id: r for r in got.collect()}
    assert (state[1].points, state[1].last_action, state[1].is_open) == (12, 9, False)


def test_stream_overlapping_games_counts_the_copy_once(spark, tmp):
    sink = _run(spark, tmp, jobs.stream_overlapping_games, "append")
    got = bag(sinks.read_changes(spark, sink, jobs.OVERLAP_OUTPUT + ", batch_id int").drop("batch_id"))
    assert got == {(2, "p", 2, 2): 1, (5, "p", 3, 2): 1}


def test_stream_rule_alert_is_withdrawn_by_a_late_move(spark, tmp):
    sink = _run(spark, tmp, jobs.stream_rule_violations, "append")
    changes = sinks.read_changes(spark, sink, jobs.ALERT_OUTPUT + ", batch_id int")
    mismatch = [(r.batch_id, r.active) for r in
                changes.where((F.col("seq") == 3) & (F.col("rule") == "points_mismatch"))
                .orderBy("batch_id").collect()]
    assert [a for _, a in mismatch] == [True, False]
    current = sinks.latest(spark, sink, ["seq", "rule"], jobs.ALERT_OUTPUT + ", batch_id int")
    final = current.where("active").select("seq", "rule", "game_id", "action_number")
    assert bag(final) == bag(sequence.rule_violations(_whole_log(spark)))


def _states_kept(spark, tmp, build, mode):
    """States that a stream keeps for the made-up log's three games."""
    inbox, sink, ckpt = (os.path.join(tmp, n) for n in ("inbox", "sink", "ckpt"))
    _write_batch(spark, inbox, BATCHES[0] + BATCHES[1] + BATCHES[2])
    query = sinks.run_stream(build(sources.game_action_stream(spark, inbox)), sink, ckpt, mode)
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])


def test_game_states_of_neighbouring_games_share_a_call(spark, tmp):
    assert _states_kept(spark, tmp, jobs.stream_game_states, "update") == 1


def test_rule_alerts_of_neighbouring_games_share_a_call(spark, tmp):
    assert _states_kept(spark, tmp, jobs.stream_rule_violations, "append") == 1


def test_stream_ingest_lands_every_body_once(spark, tmp):
    from playtally.sources.records import land_game_records, game_record_rejects
    from playtally.streaming.sources import RECORDS_SCHEMA
    inbox, landed, quarantine, ckpt = (os.path.join(tmp, n) for n in ("in", "l", "q", "c"))
    parts = [[(0, "f", '{"game": 1}'), (1, "f", "junk")], [(2, "f", '{"game": "2"}'), (3, "f", '{"game": 3}')]]
    for part in parts:
        spark.createDataFrame(part, RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        jobs.stream_ingest_game_records(sources.record_stream(spark, inbox, 1), landed, quarantine, ckpt)
    assert sorted(r.seq for r in spark.read.parquet(landed).collect()) == [0, 3]
    assert sorted((r.seq, r.reason) for r in spark.read.parquet(quarantine).collect()) == [
        (1, "unparseable"), (2, "bad_type")]


def test_stream_sender_bills_equal_batch_after_every_micro_batch(spark, tmp):
    from decimal import Decimal

    from playtally.operators import billing
    from playtally.streaming.sources import MESSAGES_SCHEMA
    from playtally.sources.tables import flatten_messages
    inbox, sink, ckpt = (os.path.join(tmp, n) for n in ("inbox", "sink", "ckpt"))
    parts = [[(i, "u1", "public", "all", None, "x" * 15) for i in range(start, start + 60)]
             for start in (0, 60)]
    seen = []
    for k, part in enumerate(parts):
        seen += part
        spark.createDataFrame(part, MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream = jobs.stream_sender_bills(sources.message_stream(spark, inbox, max_files_per_trigger=1))
        sinks.run_stream(stream, sink, ckpt, "update")
        now = sinks.latest(spark, sink, ["user_id"],
                           "user_id string, n_messages long, amount decimal(18,2), batch_id int")
        want = billing.sender_bills(flatten_messages(spark.createDataFrame(seen, MESSAGES_SCHEMA)))
        assert bag(now) == bag(want.select(*now.columns))
    assert now.first().amount == Decimal("7.98")



def test_expiry_with_an_available_now_run_is_refused(spark, tmp):
    import pytest
    inbox = os.path.join(tmp, "inbox")
    _write_batch(spark, inbox, BATCHES[0])
    stream = jobs.stream_game_states(sources.game_action_stream(spark, inbox), ended_retention_ms=1000)
    with pytest.raises(ValueError):
        sinks.run_stream(stream, os.path.join(tmp, "sink"), os.path.join(tmp, "ckpt"))


def test_raw_files_are_landed_once_across_a_restart(spark, tmp):
    # Made up for the test: cut records, junk lines and a file without a final line end.
    from playtally.streaming.sources import raw_record_stream

    record = lambda game: '{\n   "game": %d,\n   "user": "{u"\n}\n' % game
    deliveries = [{"b.json": "junk\n" + record(1) + record(2), "c.json": '{"game": 9}'},
                  {"a.json": record(3) + '{\n   "game": 4,\n' + record(5) + "} tail\n\n" + record(3).rstrip("\n")}]
    os.makedirs(f"{tmp}/inbox")
    for files in deliveries:
        for name, text in files.items():
            with open(f"{tmp}/inbox/{name}", "w") as fh:
                fh.write(text)
        jobs.stream_ingest_game_records(raw_record_stream(spark, f"{tmp}/inbox"), f"{tmp}/landed", f"{tmp}/bad", f"{tmp}/cp")
    landed = sorted((r.file_name, r.game_id) for r in spark.read.parquet(f"{tmp}/landed").collect())
    assert landed == [("a.json", 3), ("a.json", 3), ("a.json", 5), ("b.json", 1), ("b.json", 2), ("c.json", 9)]
    bad = sorted((r.file_name, r.body.strip()) for r in spark.read.parquet(f"{tmp}/bad").collect())
    assert bad == [("a.json", '{\n   "game": 4,'), ("a.json", "} tail"), ("b.json", "junk")]


def test_a_late_row_after_expiry_still_counts(spark):
    import pandas as pd

    class State:
        """Keeps one game's state like the engine does."""
        exists = hasTimedOut = False

        def update(self, values):
            self.exists, self.get = True, values

        def remove(self):
            self.exists = False

        def setTimeoutDuration(self, _):
            pass

    rows = lambda *r: iter([pd.DataFrame(r, columns=["seq", "action_type", "action_number", "points_added"])])
    update, state = jobs._game_state_updater(1, 1), State()
    emitted = list(update((7, "u"), rows((1, "gameStart", 1, None), (2, "Move", 2, 5), (3, "gameEnd", 9, None)), state))
    state.hasTimedOut = True
    assert list(update((7, "u"), iter([]), state)) == [] and not state.exists
    state.hasTimedOut = False
    emitted += list(update((7, "u"), rows((8, "specialMove", 4, -2)), state))
    states = spark.createDataFrame(pd.concat(emitted).astype({"last_action": "int64"}))
    assert [tuple(r) for r in jobs.joined_game_states(states).collect()] == [(7, "u", 3, 9, 1, False)]
