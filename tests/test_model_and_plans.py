"""Held-out accuracy of the opening model, and plan properties of the reports."""

from playtally.operators import games, outcome_model, words
from playtally.plans import reports
from playtally.sources import tables

from .helpers import bag


def test_opening_model_beats_the_majority_guess(spark, data_dir):
    pred = outcome_model.outcome_from_opening(tables.game_actions(spark, f"{data_dir}/sf0.01"))
    row = outcome_model.holdout_accuracy(pred).first()
    assert row.games > 100
    assert row.accuracy > max(row.win_rate, 1 - row.win_rate)
    assert pred.where("p_win < 0 or p_win > 1").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_reports_stay_in_the_jvm_and_push_filters(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ["move_histogram", "player_summaries", "game_states", "sender_bills",
                 "word_counts", "running_score", "rule_violations"]:
        plan = _plan(getattr(reports, name)(spark, folder))
        assert "EvalPython" not in plan, name
    for name in ["move_histogram", "player_summaries", "player_activity", "sender_bills",
                 "running_score", "action_sequence", "rule_violations"]:
        plan = _plan(getattr(reports, name)(spark, folder))
        assert plan.count("Exchange hashpartitioning") == 1, name
        assert plan.count("FileScan") == 1, name
    scan = _plan(reports.move_histogram(spark, folder))
    assert "PushedFilters: [" in scan and "IsNotNull(game" in scan
    assert "ReadSchema: struct<game:bigint,action:struct<actionType:string,location:struct<x:int,y:int>>>" in scan


def test_laws(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    summaries = reports.player_summaries(spark, folder)
    assert summaries.where("moves <> regular + special").count() == 0
    assert bag(reports.popular_words(spark, folder), ["word", "n"]) == bag(reports.word_counts(spark, folder))
    profile = reports.action_type_profile(spark, folder)
    assert abs(sum(r.share for r in profile.collect()) - 1) < 1e-9
