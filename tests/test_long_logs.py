"""Long logs are dealt out to more tasks than the session's number of shuffle partitions."""

import json
import re

import pytest

from playtally.operators import common, games, outcome_model, sequence, words

from .helpers import game_log, message_log

REPORTS = {
    "action_sequence": sequence.action_sequence,
    "late_actions": sequence.late_actions,
    "special_move_usage": games.special_move_usage,
    "game_summaries": games.game_summaries,
    "opening_features": outcome_model.opening_features,
    "running_score": sequence.running_score,
}


@pytest.mark.parametrize("name", REPORTS)
def test_tasks_grow_with_the_game_log(spark, monkeypatch, capsys, name):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    log = game_log(spark, [json.dumps({"game": i, "user": "u", "action": {"actionType": "Move", "actionNumber": 1}})
                           for i in range(12)])
    REPORTS[name](log).explain()
    assert set(re.findall(r"hashpartitioning\(game_id#\w+, (\d+)\)", capsys.readouterr().out)) == {"13"}


@pytest.mark.parametrize("name", ["game_summaries", "opening_features", "running_score"])
def test_sessions_with_many_partitions_do_not_merge_a_game_log(spark, monkeypatch, capsys, name):
    monkeypatch.setattr(common, "TASK_ROWS", 1)
    log = game_log(spark, [json.dumps({"game": i, "user": "u", "action": {"actionType": "Move", "actionNumber": 1}})
                           for i in range(12)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        REPORTS[name](log).explain()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.findall(r"hashpartitioning\(game_id#\w+, (\d+)\), (\w+)", capsys.readouterr().out) == [
        ("13", "REPARTITION_BY_NUM")]


def test_tasks_grow_with_the_message_log(spark, monkeypatch, capsys):
    monkeypatch.setattr(words, "TASK_MESSAGES", 1)
    words.word_message_frequency(message_log(spark, [(i, "u", "public", "all", None, "a b") for i in range(12)])).explain()
    assert re.search(r"hashpartitioning\(message_id#\w+, 13\)", capsys.readouterr().out)
