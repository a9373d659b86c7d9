"""Hand-computed cases of the game reports."""

import pytest

from playtally.operators import games, sequence

from .helpers import as_dict, bag, game_log

# A small made-up game log: two games for u1, a truncated mean for u2, a
# player with only a start, an end without a start with the literal WON
# label, and an unknown action type.
LOG = [
    '{"game":1,"user":"u1","action":{"actionType":"gameStart","actionNumber":1}}',
    '{"game":1,"user":"u1","action":{"actionType":"Move","actionNumber":2,"pointsAdded":20,"points":20,"location":{"x":3,"y":4}}}',
    '{"game":1,"user":"u1","action":{"actionType":"specialMove","actionNumber":3,"pointsAdded":20,"points":40,"move":"Clear"}}',
    '{"game":1,"user":"u1","action":{"actionType":"Move","actionNumber":5,"pointsAdded":5,"points":45,"location":{"x":3,"y":4}}}',
    '{"game":1,"user":"u1","action":{"actionType":"gameEnd","actionNumber":9,"points":45,"gameStatus":"WIN"}}',
    '{"game":2,"user":"u1","action":{"actionType":"gameStart","actionNumber":1}}',
    '{"game":2,"user":"u1","action":{"actionType":"Move","actionNumber":2,"pointsAdded":-4,"points":-4,"location":{"x":10,"y":2}}}',
    '{"game":3,"user":"u2","action":{"actionType":"gameStart","actionNumber":1}}',
    '{"game":3,"user":"u2","action":{"actionType":"Move","actionNumber":2,"pointsAdded":-10,"points":-10,"location":{"x":2,"y":1}}}',
    '{"game":3,"user":"u2","action":{"actionType":"specialMove","actionNumber":3,"pointsAdded":3,"points":-7,"move":"Rotate"}}',
    '{"game":3,"user":"u2","action":{"actionType":"gameEnd","actionNumber":9,"points":-7,"gameStatus":"LOSS"}}',
    '{"game":4,"user":"u10","action":{"actionType":"gameStart","actionNumber":1}}',
    '{"game":5,"user":"u3","action":{"actionType":"gameEnd","actionNumber":12,"points":50,"gameStatus":"WON"}}',
    '{"game":6,"user":"u4","action":{"actionType":"Move","actionNumber":2,"pointsAdded":1,"points":1}}',
    '{"game":6,"user":"u4","action":{"actionType":"Undo","actionNumber":3,"pointsAdded":2,"points":3}}',
]


@pytest.fixture(scope="module")
def log(spark):
    return game_log(spark, LOG).cache()


def test_game_states_keep_open_games_and_late_rows(spark):
    late = LOG[:5] + ['{"game":1,"user":"u1","action":{"actionType":"Move","actionNumber":4,"pointsAdded":7,"points":52,"location":{"x":1,"y":1}}}']
    states = as_dict(games.game_states(game_log(spark, late + LOG[5:7])), "game_id")
    assert (states[1]["points"], states[1]["last_action"], states[1]["specials_used"],
            states[1]["is_open"]) == (52, 9, 1, False)
    assert states[2]["is_open"] is True


def test_game_outcomes_use_absolute_threshold_and_compare_recorded(spark):
    ends = [
        '{"game":1,"user":"a","action":{"actionType":"gameEnd","actionNumber":9,"points":-41,"gameStatus":"WIN"}}',
        '{"game":2,"user":"b","action":{"actionType":"gameEnd","actionNumber":9,"points":40,"gameStatus":"WON"}}',
        '{"game":3,"user":"c","action":{"actionType":"gameEnd","actionNumber":9,"gameStatus":"LOSS"}}',
        '{"game":4,"user":"d","action":{"actionType":"gameEnd","actionNumber":9,"points":-2147483648,"gameStatus":"WIN"}}',
    ]
    got = {r.game_id: (r.outcome, r.agrees) for r in games.game_outcomes(game_log(spark, ends)).collect()}
    assert got == {1: ("WIN", True), 2: ("LOSS", False), 3: (None, None), 4: ("WIN", True)}


def test_action_sequence_ordinals_and_skips(spark):
    rows = [
        '{"game":7,"user":"u","action":{"actionType":"gameStart","actionNumber":1}}',
        '{"game":7,"user":"u","action":{"actionType":"Move","actionNumber":3,"pointsAdded":1}}',
        '{"game":7,"user":"u","action":{"actionType":"Move","actionNumber":3,"pointsAdded":1}}',
        '{"game":7,"user":"u","action":{"actionType":"Move","actionNumber":2,"pointsAdded":1}}',
    ]
    got = {r.seq: (r.ordinal, r.skipped) for r in sequence.action_sequence(game_log(spark, rows)).collect()}
    assert got == {0: (1, 0), 3: (2, 0), 1: (3, 0), 2: (4, -1)}


def test_running_score_places_late_rows_by_number_and_copies_once(spark):
    rows = [
        '{"seq":10,"game":8,"user":"u","action":{"actionType":"gameStart","actionNumber":1,"pointsAdded":99}}',
        '{"seq":11,"game":8,"user":"u","action":{"actionType":"Move","actionNumber":3,"pointsAdded":5}}',
        '{"seq":11,"game":8,"user":"u","action":{"actionType":"Move","actionNumber":3,"pointsAdded":5}}',
        '{"seq":12,"game":8,"user":"u","action":{"actionType":"Undo","actionNumber":4}}',
        '{"seq":13,"game":8,"user":"u","action":{"actionType":"Move","actionNumber":2,"pointsAdded":-2}}',
    ]
    got = {r.seq: r.running_points for r in sequence.running_score(game_log(spark, rows)).collect()}
    assert got == {10: 0, 13: -2, 11: 3, 12: 3}


def test_late_actions_need_a_strictly_larger_earlier_number(spark):
    rows = [
        '{"game":9,"user":"u","action":{"actionType":"Move","actionNumber":5}}',
        '{"game":9,"user":"u","action":{"actionType":"Move","actionNumber":5}}',
        '{"game":9,"user":"u","action":{"actionType":"Move","actionNumber":3}}',
        '{"game":9,"user":"u","action":{"actionType":"Move","actionNumber":6}}',
    ]
    got = bag(sequence.late_actions(game_log(spark, rows)))
    assert got == {(2, 9, 3, 5): 1}


def test_each_rule_has_a_failing_case(spark):
    rows = [
        '{"game":1,"user":"u","action":{"actionType":"gameStart","actionNumber":2}}',
        '{"game":1,"user":"u","action":{"actionType":"Move","actionNumber":3,"pointsAdded":25,"points":25,"location":{"x":0,"y":5}}}',
        '{"game":1,"user":"u","action":{"actionType":"specialMove","actionNumber":4,"pointsAdded":1,"points":26,"move":"Clear"}}',
        '{"game":1,"user":"u","action":{"actionType":"specialMove","actionNumber":5,"pointsAdded":1,"points":99,"move":"Clear"}}',
        '{"game":1,"user":"u","action":{"actionType":"gameEnd","actionNumber":7,"points":27,"gameStatus":"WIN"}}',
    ]
    got = {(r.seq, r.rule) for r in sequence.rule_violations(game_log(spark, rows)).collect()}
    assert got == {(0, "start_number"), (1, "cell_range"), (1, "delta_range"),
                   (3, "repeated_special"), (3, "points_mismatch"), (4, "early_end"),
                   (4, "status_mismatch")}


def test_overlapping_games_in_log_order(spark):
    rows = [
        '{"game":1,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}',
        '{"game":2,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}',
        '{"game":1,"user":"p","action":{"actionType":"gameEnd","actionNumber":9,"points":1,"gameStatus":"LOSS"}}',
        '{"game":3,"user":"p","action":{"actionType":"gameStart","actionNumber":1}}',
        '{"game":4,"user":"q","action":{"actionType":"gameEnd","actionNumber":9,"points":1,"gameStatus":"LOSS"}}',
        '{"game":5,"user":"q","action":{"actionType":"gameStart","actionNumber":1}}',
    ]
    got = bag(sequence.overlapping_games(game_log(spark, rows)))
    assert got == {(1, "p", 2, 2): 1, (3, "p", 3, 2): 1}


def test_running_aggregate_handles_a_player_spread_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(sequence, "SEQ_BUCKET_BITS", 1)
    rows = ['{"game":%d,"user":"hot","action":{"actionType":"gameStart","actionNumber":1}}' % g
            for g in range(40)]
    got = sorted(r.open_games for r in sequence.overlapping_games(game_log(spark, rows)).collect())
    assert got == list(range(2, 41))


def test_player_streaks(spark):
    statuses = ["WIN", "WIN", "LOSS", "WIN", "WIN", "WIN", "WON", "WIN"]
    rows = ['{"game":%d,"user":"s","action":{"actionType":"gameEnd","actionNumber":9,"points":50,"gameStatus":"%s"}}'
            % (i, st) for i, st in enumerate(statuses)]
    got = sequence.player_streaks(game_log(spark, rows)).first()
    assert (got.finished, got.longest_win_streak, got.current_win_streak) == (8, 3, 1)
