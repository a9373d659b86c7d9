"""Reports as functions of ``(spark, folder)``: load the tables a report
reads from the folder of Parquet tables and run its operator.

Reports that land, export or merge a log write their files to a fresh folder
below the session's checkpoint folder and return the rows written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (associations, audience, billing, capacity, cells, games, influence, outcome_model,
                         players, profiles, replies, search, sequence, words)
from ..session import scratch_path
from ..sinks import export
from ..sources import count_lines, records, tables
from . import jobs


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.game_actions(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.messages(spark, folder)


# Game log -------------------------------------------------------------------

def move_histogram(spark, folder):
    return cells.move_histogram(_events(spark, folder))


def top_cells(spark, folder, k: int = 10):
    return cells.top_cells(_events(spark, folder), k)


def unplayed_cells(spark, folder):
    return cells.unplayed_cells(_events(spark, folder))


def player_cell_heatmap(spark, folder):
    return cells.player_cell_heatmap(_events(spark, folder))


def approx_players_per_cell(spark, folder):
    return cells.approx_players_per_cell(_events(spark, folder))


def player_summaries(spark, folder):
    return players.player_summaries(_events(spark, folder))


def player_activity(spark, folder):
    return players.player_activity(_events(spark, folder))


def player_activity_win(spark, folder):
    return players.player_activity_win(_events(spark, folder))


def win_rates(spark, folder):
    return players.win_rates(_events(spark, folder))


def player_leaderboard(spark, folder, k: int = 100):
    return players.player_leaderboard(_events(spark, folder), k)


def approx_distinct_players(spark, folder):
    return players.approx_distinct_players(_events(spark, folder))


def game_states(spark, folder):
    return games.game_states(_events(spark, folder))


def open_games_by_player(spark, folder):
    return players.open_games_by_player(games.game_states(_events(spark, folder)))


def game_summaries(spark, folder):
    return games.game_summaries(_events(spark, folder))


def special_move_usage(spark, folder):
    return games.special_move_usage(_events(spark, folder))


def special_move_popularity(spark, folder):
    return games.special_move_popularity(_events(spark, folder))


def points_added_histogram(spark, folder):
    return games.points_added_histogram(_events(spark, folder))


def game_length_distribution(spark, folder):
    return games.game_length_distribution(_events(spark, folder))


def game_outcomes(spark, folder, threshold: int = games.OUTCOME_THRESHOLD):
    return games.game_outcomes(_events(spark, folder), threshold)


def approx_game_length_quantiles(spark, folder):
    return games.approx_game_length_quantiles(_events(spark, folder))


def action_type_profile(spark, folder):
    return games.action_type_profile(_events(spark, folder))


def duplicate_game_actions(spark, folder):
    return games.duplicate_game_actions(_events(spark, folder))


def running_score(spark, folder):
    return sequence.running_score(_events(spark, folder))


def action_sequence(spark, folder):
    return sequence.action_sequence(_events(spark, folder))


def late_actions(spark, folder):
    return sequence.late_actions(_events(spark, folder))


def rule_violations(spark, folder):
    return sequence.rule_violations(_events(spark, folder))


def overlapping_games(spark, folder):
    return sequence.overlapping_games(_events(spark, folder))


def flatten_game_actions(spark, folder):
    path = scratch_path(spark, "flat-game-actions")
    export.write_flat_game_actions(_events(spark, folder), path)
    return spark.read.parquet(path)


# Message log ----------------------------------------------------------------

def message_prices(spark, folder):
    return billing.message_prices(_messages(spark, folder))


def sender_bills(spark, folder):
    return billing.sender_bills(_messages(spark, folder))


def sender_invoices(spark, folder):
    return jobs.invoice_senders_job(_messages(spark, folder), scratch_path(spark, "invoices"))


def top_senders_by_bill(spark, folder, k: int = 20):
    return billing.top_senders_by_bill(_messages(spark, folder), k)


def message_price_distribution(spark, folder):
    return billing.message_price_distribution(_messages(spark, folder))


def message_words(spark, folder):
    return words.message_words(_messages(spark, folder))


def word_counts(spark, folder):
    return words.word_counts(_messages(spark, folder))


def popular_words(spark, folder):
    return words.popular_words(_messages(spark, folder))


def sender_top_words(spark, folder):
    return words.sender_top_words(_messages(spark, folder))


def sender_vocabulary(spark, folder):
    return words.sender_vocabulary(_messages(spark, folder))


def word_message_frequency(spark, folder):
    return words.word_message_frequency(_messages(spark, folder))


def approx_top_words(spark, folder):
    return words.approx_top_words(_messages(spark, folder))


def sender_activity(spark, folder):
    return audience.sender_activity(_messages(spark, folder))


def recipient_inbox(spark, folder):
    return audience.recipient_inbox(_messages(spark, folder))


def reply_rate_by_status(spark, folder):
    return audience.reply_rate_by_status(_messages(spark, folder))


def duplicate_messages(spark, folder):
    return audience.duplicate_messages(_messages(spark, folder))


def audience_violations(spark, folder):
    return audience.audience_violations(_messages(spark, folder))


def audience_mix(spark, folder):
    return audience.audience_mix(_messages(spark, folder))


def reply_links(spark, folder):
    return replies.reply_links(_messages(spark, folder))


def reply_threads(spark, folder):
    return replies.reply_threads(_messages(spark, folder))


def reply_thread_sizes(spark, folder):
    return replies.reply_thread_sizes(_messages(spark, folder))


def reply_communities(spark, folder):
    return replies.reply_communities(_messages(spark, folder))


# Raw records and count lines -----------------------------------------------

def ingest_game_records(spark, folder):
    return jobs.ingest_game_records_job(tables.game_records(spark, folder), scratch_path(spark, "game-log"),
                                        scratch_path(spark, "game-log-rejects")).result


def game_record_rejects(spark, folder):
    return records.game_record_rejects(tables.game_records(spark, folder))


def ingest_message_records(spark, folder):
    return jobs.ingest_message_records_job(tables.message_records(spark, folder), scratch_path(spark, "messages"),
                                           scratch_path(spark, "message-rejects")).result


def message_record_rejects(spark, folder):
    return records.message_record_rejects(tables.message_records(spark, folder))


def read_count_lines(spark, folder):
    return count_lines.read_count_lines(tables.word_count_lines(spark, folder))


def count_line_rejects(spark, folder):
    return count_lines.count_line_rejects(tables.word_count_lines(spark, folder))


def merged_word_ranking(spark, folder):
    return jobs.write_merged_ranking(tables.word_count_lines(spark, folder),
                                     scratch_path(spark, "merged-ranking")).result


# Exports -------------------------------------------------------------------

def export_game_log_json(spark, folder):
    events = _events(spark, folder)
    export.export_game_log(events, scratch_path(spark, "game-log-json"))
    return export.game_log_lines(events)


def export_messages_json(spark, folder):
    posted = _messages(spark, folder)
    export.export_messages(posted, scratch_path(spark, "messages-json"))
    return export.message_lines(posted)


# Models --------------------------------------------------------------------

def outcome_from_opening(spark, folder):
    return outcome_model.outcome_from_opening(_events(spark, folder))


def player_streaks(spark, folder):
    return sequence.player_streaks(_events(spark, folder))


def player_streaks_by_game_length(spark, folder):
    return sequence.player_streaks_by_game_length(_events(spark, folder))


def record_reject_summary(spark, folder):
    return records.record_reject_summary(tables.game_records(spark, folder),
                                         tables.message_records(spark, folder))


def reply_latency(spark, folder):
    return replies.reply_latency(_messages(spark, folder))


def user_influence(spark, folder):
    return influence.user_influence(_messages(spark, folder))


def word_associations(spark, folder):
    return associations.word_associations(_messages(spark, folder))


def user_profiles(spark, folder):
    path = scratch_path(spark, "user-profiles")
    profiles.user_profiles(_events(spark, folder), _messages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def clean_game_log(spark, folder):
    return jobs.clean_game_log_job(_events(spark, folder), scratch_path(spark, "clean-log"),
                                   scratch_path(spark, "clean-log-quarantine")).result


def concurrent_games(spark, folder):
    return capacity.concurrent_games(_events(spark, folder))


def message_search_index(spark, folder):
    return search.write_index(_messages(spark, folder), scratch_path(spark, "message-index"))
