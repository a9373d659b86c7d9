"""Whole jobs: read raw record files, compute a report, write text lines.

Each job reads the files under ``input_path`` in parallel splits, keeps
rejected records apart (optionally writing them with their body to
``rejects_path``), writes its sorted ``key<TAB>value`` lines to
``output_path`` (refusing existing output unless ``mode="overwrite"``) and
returns a ``JobResult`` with the result rows and record counts. Raw files are
read and checked once: the checked records are stored below the checkpoint
folder, and output, counts, rejects and result rows all come from there.
Validity is decided per job from the members that job reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pricing import format_amount
from ..functions.render import cell_label, json_object
from ..operators.billing import sender_bills, sender_invoices
from ..operators.cleaning import checked_actions, clean_actions
from ..operators.players import (activity_row_use, summarize_activity, summarize_players,
                                 summary_row_is_valid)
from ..operators.words import rank_words, sender_top_words, word_counts
from ..sinks.text import REFUSE, write_tab_lines
from ..sources.record_files import read_record_files
from ..sources.count_lines import parse_count_lines, read_count_files
from ..sources.records import (GAME_MEMBERS, MESSAGE_MEMBERS, NUMBERED_GAME_MEMBERS, accepted_rows,
                               checked_game_records, checked_message_records, rejected_rows,
                               with_game_reason, with_message_reason)
from ..session import stored


@dataclass
class JobResult:
    result: DataFrame
    accepted: int
    rejected: int


def _r(name: str) -> Column:
    return F.col(f"r.{name}")


def _finish(checked: DataFrame, counted: Column, rejected: Column,
            rejects_path: str | None, mode: str) -> tuple[int, int]:
    """Count used and rejected records; optionally keep the rejects apart."""
    counts = checked.agg(F.count_if(counted).alias("a"), F.count_if(rejected).alias("r")).first()
    if rejects_path:
        checked.where(rejected).select("file_name", "body").write.mode(mode).json(rejects_path)
    return int(counts["a"]), int(counts["r"])


def _stored_check(checked: DataFrame, rejects_path: str | None) -> DataFrame:
    """Checked records, with their bodies only where rejects are to be kept."""
    return stored(checked if rejects_path else checked.drop("body"), "checked-records")


def game_file_records(spark: SparkSession, input_path: str, rejects_path: str | None = None) -> DataFrame:
    return _stored_check(checked_game_records(read_record_files(spark, input_path)), rejects_path)


def message_file_records(spark: SparkSession, input_path: str, rejects_path: str | None = None) -> DataFrame:
    return _stored_check(checked_message_records(read_record_files(spark, input_path)), rejects_path)


def cell_histogram_counts(checked: DataFrame) -> tuple[DataFrame, Column, Column]:
    """(``cell, n``, counted, rejected) for checked game records."""
    record = _r("parsed") & _r("has_game")
    move = record & F.coalesce(_r("action_type") == "Move", F.lit(False))
    has_cell = _r("x").isNotNull() & _r("y").isNotNull()
    counted = move & has_cell
    rejected = ~_r("parsed") | (move & ~has_cell)
    result = (checked.where(counted).groupBy(_r("x").alias("x"), _r("y").alias("y"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(cell_label(F.col("x"), F.col("y")).alias("cell"), "n"))
    return result, counted, rejected


def cell_histogram_job(spark: SparkSession, input_path: str, output_path: str,
                       mode: str = REFUSE, rejects_path: str | None = None) -> JobResult:
    """Regular moves per board cell, written as ``(x,y)<TAB>n`` in cell byte order."""
    checked = game_file_records(spark, input_path, rejects_path)
    result, counted, rejected = cell_histogram_counts(checked)
    write_tab_lines(result, output_path, F.col("cell"), F.col("n"), [F.col("cell")], mode)
    return JobResult(result, *_finish(checked, counted, rejected, rejects_path, mode))


def player_summary_rows(checked: DataFrame) -> tuple[DataFrame, Column, Column]:
    record = _r("parsed") & _r("has_game")
    valid = record & F.coalesce(summary_row_is_valid(
        _r("action_type"), _r("user_id"), _r("points_added"), _r("game_status")), F.lit(False))
    rejected = ~_r("parsed") | (record & ~valid)
    rows = checked.where(valid).select(_r("user_id").alias("user_id"),
                                       _r("action_type").alias("action_type"),
                                       _r("points_added").alias("points_added"))
    return summarize_players(rows), valid, rejected


def player_summary_job(spark: SparkSession, input_path: str, output_path: str,
                       mode: str = REFUSE, rejects_path: str | None = None) -> JobResult:
    """Per player ``user<TAB>{"user":..,"moves":..,"regular":..,"special":..,
    "score":..,"perMove":..}`` lines in user byte order."""
    checked = game_file_records(spark, input_path, rejects_path)
    result, valid, rejected = player_summary_rows(checked)
    value = json_object(("user", F.col("user_id")), ("moves", F.col("moves")),
                        ("regular", F.col("regular")), ("special", F.col("special")),
                        ("score", F.col("score")), ("perMove", F.col("per_move")))
    write_tab_lines(result, output_path, F.col("user_id"), value, [F.col("user_id")], mode)
    return JobResult(result, *_finish(checked, valid, rejected, rejects_path, mode))


def player_activity_rows(checked: DataFrame, win_label: str = "WON"):
    record = _r("parsed") & _r("has_game")
    used_type, complete = activity_row_use(_r("action_type"), _r("user_id"), _r("game_status"),
                                           _r("points"), _r("action_number"))
    used = record & F.coalesce(used_type, F.lit(False))
    valid = used & F.coalesce(complete, F.lit(False))
    rejected = ~_r("parsed") | (used & ~valid)
    rows = checked.where(valid).select(*[_r(c).alias(c) for c in (
        "user_id", "action_type", "game_status", "points", "action_number")])
    return summarize_activity(rows, win_label), valid, rejected


def player_activity_job(spark: SparkSession, input_path: str, output_path: str,
                        win_label: str = "WON", mode: str = REFUSE,
                        rejects_path: str | None = None) -> JobResult:
    """Per player ``user<TAB>{"gamePlayed":..,"gamesWon":..,"gamesLost":..,
    "highestGameEndScore":..,"largestNMoves":..}`` lines in user byte order."""
    checked = game_file_records(spark, input_path, rejects_path)
    result, valid, rejected = player_activity_rows(checked, win_label)
    value = json_object(("gamePlayed", F.col("games_played")), ("gamesWon", F.col("games_won")),
                        ("gamesLost", F.col("games_lost")),
                        ("highestGameEndScore", F.col("highest_score")),
                        ("largestNMoves", F.col("longest_game")))
    write_tab_lines(result, output_path, F.col("user_id"), value, [F.col("user_id")], mode)
    return JobResult(result, *_finish(checked, valid, rejected, rejects_path, mode))


def message_rows(checked: DataFrame, need_user: bool) -> tuple[DataFrame, Column, Column]:
    """Flat valid messages: records have a non-null ``text`` member; text
    (and ``user`` when needed) must be strings, else rejected."""
    record = _r("parsed") & _r("has_text")
    valid = record & _r("text").isNotNull()
    if need_user:
        valid = valid & _r("user_id").isNotNull()
    rejected = ~_r("parsed") | (record & ~valid)
    rows = checked.where(valid).select(_r("message_id").alias("message_id"),
                                       _r("user_id").alias("user_id"), _r("text").alias("text"))
    return rows, valid, rejected


def sender_billing_job(spark: SparkSession, input_path: str, output_path: str,
                       mode: str = REFUSE, rejects_path: str | None = None) -> JobResult:
    """Per sender ``user<TAB>$amount`` lines in user byte order."""
    checked = message_file_records(spark, input_path, rejects_path)
    rows, valid, rejected = message_rows(checked, need_user=True)
    result = sender_bills(rows)
    write_tab_lines(result, output_path, F.col("user_id"), format_amount(F.col("amount")),
                    [F.col("user_id")], mode)
    return JobResult(result, *_finish(checked, valid, rejected, rejects_path, mode))


def sender_top_words_job(spark: SparkSession, input_path: str, output_path: str,
                         mode: str = REFUSE, rejects_path: str | None = None) -> JobResult:
    """Per sender ``user<TAB>word, word`` lines (all tied top words) in user byte order."""
    checked = message_file_records(spark, input_path, rejects_path)
    rows, valid, rejected = message_rows(checked, need_user=True)
    result = sender_top_words(rows)
    write_tab_lines(result, output_path, F.col("user_id"), F.col("words"), [F.col("user_id")], mode)
    return JobResult(result, *_finish(checked, valid, rejected, rejects_path, mode))


def word_count_job(spark: SparkSession, input_path: str, output_path: str,
                   mode: str = REFUSE, rejects_path: str | None = None) -> JobResult:
    """``word<TAB>n`` lines over all valid records, in word byte order."""
    checked = message_file_records(spark, input_path, rejects_path)
    rows, valid, rejected = message_rows(checked, need_user=False)
    result = word_counts(rows)
    write_tab_lines(result, output_path, F.col("word"), F.col("n"), [F.col("word")], mode)
    return JobResult(result, *_finish(checked, valid, rejected, rejects_path, mode))


def ranked_word_count_job(spark: SparkSession, input_path: str, counts_path: str,
                          ranked_path: str, mode: str = REFUSE,
                          rejects_path: str | None = None) -> JobResult:
    """Word counts, then every word again as ``n<TAB>word`` lines ordered by
    count descending, ties by word, over the whole output. The ranking reads
    the counts the first stage wrote, so a failed first stage fails the job."""
    counted = word_count_job(spark, input_path, counts_path, mode, rejects_path)
    written = (spark.read.option("sep", "\t").schema("word string, n long").csv(counts_path))
    ranked = rank_words(written)
    write_tab_lines(ranked, ranked_path, F.col("n"), F.col("word"), [F.col("position")], mode)
    return JobResult(ranked, counted.accepted, counted.rejected)


def _land(checked: DataFrame, members, landed_path: str, quarantine_path: str,
          mode: str) -> JobResult:
    """Write accepted rows as Parquet and rejected bodies with their reason to
    the quarantine. The checked records are stored first, without accepted bodies,
    so that the Python check runs a single time for both outputs and the counts."""
    checked = stored(checked.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))), "checked-records")
    accepted_rows(checked, members).write.mode(mode).parquet(landed_path)
    rejected_rows(checked, keep_body=True).write.mode(mode).parquet(quarantine_path)
    counts = checked.agg(F.count_if(F.col("reason").isNull()).alias("a"),
                         F.count_if(F.col("reason").isNotNull()).alias("r")).first()
    return JobResult(checked.sparkSession.read.parquet(landed_path), int(counts["a"]), int(counts["r"]))


def ingest_game_records_job(records: DataFrame, landed_path: str, quarantine_path: str,
                            mode: str = REFUSE) -> JobResult:
    """Land raw game records (``body`` plus ``seq``/``file_name`` when known),
    e.g. from ``read_record_files``, as a typed table plus a quarantine."""
    return _land(with_game_reason(checked_game_records(records)), GAME_MEMBERS,
                 landed_path, quarantine_path, mode)


def ingest_game_files_job(spark: SparkSession, input_path: str, landed_path: str, quarantine_path: str,
                          mode: str = REFUSE) -> JobResult:
    """Land game-log files whose records carry their log position as a member ``seq``.

    Objects may be pretty-printed, one per line or several per line."""
    checked = checked_game_records(read_record_files(spark, input_path), NUMBERED_GAME_MEMBERS)
    return _land(with_game_reason(checked), NUMBERED_GAME_MEMBERS, landed_path, quarantine_path, mode)


def ingest_message_records_job(records: DataFrame, landed_path: str, quarantine_path: str,
                               mode: str = REFUSE) -> JobResult:
    """Land raw message records as a typed table plus a quarantine."""
    return _land(with_message_reason(checked_message_records(records)), MESSAGE_MEMBERS,
                 landed_path, quarantine_path, mode)


def clean_game_log_job(events: DataFrame, clean_path: str, quarantine_path: str, mode: str = REFUSE) -> JobResult:
    """Write the repaired game log, and apart from it the rows that cannot be repaired
    because their game, action number or action type is unknown."""
    rows = stored(checked_actions(events), "game-rows")
    clean_actions(rows.where("repairable")).write.mode(mode).parquet(clean_path)
    rows.where("not repairable").drop("repairable").write.mode(mode).parquet(quarantine_path)
    counts = rows.agg(F.count_if("repairable").alias("a"), F.count_if(~F.col("repairable")).alias("r")).first()
    return JobResult(events.sparkSession.read.parquet(clean_path), int(counts["a"]), int(counts["r"]))


def invoice_senders_job(messages: DataFrame, output_path: str, period_size: int = 1000,
                        until: int | None = None) -> DataFrame:
    """Add the invoices that are missing from the table at ``output_path`` and return the table.

    An invoice that is stored already is never written again, so running the job once more
    for the same periods, or after a run that broke off, charges nobody twice. Periods from
    ``until`` on are left for a later run: while messages still arrive, name the period
    that is not over yet, because its invoice would stay as it is."""
    invoices = sender_invoices(messages, period_size)
    if until is not None:
        invoices = invoices.where(F.col("period") < until)
    invoices.limit(0).write.mode("ignore").parquet(output_path)
    reader = messages.sparkSession.read.schema(invoices.schema)
    invoices.join(reader.parquet(output_path), ["user_id", "period"], "left_anti").write.mode("append").parquet(output_path)
    return reader.parquet(output_path)


def write_merged_ranking(lines: DataFrame, output_path: str, mode: str = REFUSE) -> JobResult:
    """Merge ``word<TAB>count`` texts in column ``line`` into one total per
    word and write ``n<TAB>word`` lines by descending count, ties by word."""
    parsed = parse_count_lines(lines)
    ranked = rank_words(parsed.where(F.col("reason").isNull()).groupBy("word").agg(F.sum("n").alias("n")))
    ranked = ranked.select("position", "word", "n")
    write_tab_lines(ranked, output_path, F.col("n"), F.col("word"), [F.col("position")], mode)
    counts = parsed.agg(F.count_if(F.col("reason").isNull()).alias("a"),
                        F.count_if(F.col("reason").isNotNull()).alias("r")).first()
    return JobResult(ranked, int(counts["a"]), int(counts["r"]))


def merged_word_ranking_job(spark: SparkSession, input_path: str, output_path: str,
                            mode: str = REFUSE) -> JobResult:
    """``write_merged_ranking`` over the count files that earlier jobs wrote to ``input_path``."""
    return write_merged_ranking(read_count_files(spark, input_path), output_path, mode)
