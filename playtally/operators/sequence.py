"""Order-dependent game reports: running totals, positions, late rows, rule audit.

"Game order" is action number, then seq. A game is short, so its running values
are plain windows over one exchange by game. A player's log grows without bound;
running values over it go through the skew-safe ``running_aggregate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import bucketed_distinct, dealt_out, running_aggregate
from .games import END, MOVE, SPECIAL, START, outcome_rule

GAME_ORDER = ["action_number", "seq"]
# Bucket width (as a power of two) for the running aggregates: 65536 seq positions
# within a player's or a game's log. A right shift floors like a division but never
# yields null, so no null check is inferred on one branch of the self-join, and both
# branches can share one scan and exchange.
SEQ_BUCKET_BITS = 16
BOARD_SIZE = 20
MAX_DELTA = 20
MIN_END_NUMBER = 9


def in_game():
    """Window over a game's rows in game order."""
    return Window.partitionBy("game_id").orderBy(*GAME_ORDER)


def _seq_bucket():
    return F.shiftright(F.col("seq"), SEQ_BUCKET_BITS)


def numbered_game_rows(events: DataFrame, columns: list[str]) -> DataFrame:
    """Game rows that have an action number, copies counted once, partitioned by game."""
    rows = events.where(F.col("game_id").isNotNull() & F.col("has_action")
                        & F.col("action_number").isNotNull())
    return dealt_out(rows.select("seq", "game_id", "action_number", *columns), events, "game_id").distinct()


def points_step():
    """What a row adds to the points of its game."""
    t = F.col("action_type")
    return (F.when(t.isin(START, END), F.lit(0))
            .otherwise(F.coalesce(F.col("points_added"), F.lit(0))).cast("long"))


def with_running_points(rows: DataFrame) -> DataFrame:
    return rows.withColumn("running_points", F.sum(points_step()).over(
        in_game().rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def running_score(events: DataFrame) -> DataFrame:
    """Running points total at every action, rebuilt from the deltas in game
    order; starts and ends add 0. Late rows take their place by number."""
    return (with_running_points(numbered_game_rows(events, ["action_type", "points_added"]))
            .select("seq", "game_id", "action_number", "running_points"))


def action_sequence(events: DataFrame) -> DataFrame:
    """True 1-based position of each action in its game, and how many action
    numbers were skipped just before it (-1 for a repeated number)."""
    before = F.coalesce(F.lag("action_number").over(in_game()), F.lit(0))
    return numbered_game_rows(events, []).select(
        "seq", "game_id", "action_number", F.row_number().over(in_game()).cast("long").alias("ordinal"),
        (F.col("action_number").cast("long") - before - 1).alias("skipped"))


def late_actions(events: DataFrame) -> DataFrame:
    """Actions logged after a higher-numbered action of the same game."""
    before = Window.partitionBy("game_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered_game_rows(events, []).withColumn("max_earlier", F.max("action_number").over(before))
            .where(F.col("max_earlier") > F.col("action_number"))
            .select("seq", "game_id", "action_number", "max_earlier"))


def _is_repeated_special():
    """Whether a special move occurred earlier in its game already."""
    use = F.row_number().over(Window.partitionBy("game_id", "action_type", "special_move").orderBy(*GAME_ORDER))
    return (F.col("action_type") == SPECIAL) & F.col("special_move").isNotNull() & (use > 1)


RULES = ("start_number", "cell_range", "delta_range", "repeated_special", "early_end",
         "points_mismatch", "status_mismatch")


def rule_checks(rows: DataFrame) -> DataFrame:
    """Add ``rules``, the array of rules each row breaks, to game rows that
    carry ``running_points`` and ``repeated_special``."""
    t = F.col("action_type")
    x, y, pa = F.col("x"), F.col("y"), F.col("points_added")
    def off_board(c):
        return c.isNotNull() & ~c.between(1, BOARD_SIZE)

    checks = {
        "start_number": (t == START) & (F.col("action_number") != 1),
        "cell_range": (t == MOVE) & (off_board(x) | off_board(y)),
        "delta_range": t.isin(MOVE, SPECIAL) & pa.isNotNull() & ~pa.between(-MAX_DELTA, MAX_DELTA),
        "repeated_special": F.coalesce(F.col("repeated_special"), F.lit(False)),
        "early_end": (t == END) & (F.col("action_number") < MIN_END_NUMBER),
        "points_mismatch": (F.coalesce(t != START, F.lit(True)) & F.col("points").isNotNull()
                            & (F.col("points") != F.col("running_points"))),
        "status_mismatch": ((t == END) & F.col("points").isNotNull()
                            & ~F.col("game_status").eqNullSafe(outcome_rule(F.col("points")))),
    }
    flags = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]))
    return rows.withColumn("rules", flags)


def rule_violations(events: DataFrame) -> DataFrame:
    """One row per (action, broken rule) of the game's rules."""
    rows = with_running_points(numbered_game_rows(
        events, ["action_type", "points_added", "points", "x", "y", "special_move", "game_status"]))
    return (rule_checks(rows.withColumn("repeated_special", _is_repeated_special()))
            .select("seq", F.explode("rules").alias("rule"), "game_id", "action_number"))


def overlapping_games(events: DataFrame) -> DataFrame:
    """Starts that break the one-open-game rule: per player in log order,
    +1 per start and -1 per end; starts where the count exceeds 1."""
    t = F.col("action_type")
    rows = bucketed_distinct(events.where(F.col("game_id").isNotNull() & F.col("user_id").isNotNull()
                                          & F.col("has_action") & t.isin(START, END)),
                             ["user_id"], _seq_bucket(), ["user_id", "game_id", "action_type"])
    step = F.when(t == START, F.lit(1)).otherwise(F.lit(-1)).cast("long")
    counted = running_aggregate(rows, ["user_id"], ["seq"], F.col("_bucket"), step, "open_games")
    return (counted.where((t == START) & (F.col("open_games") > 1))
            .select("seq", "user_id", "game_id", "open_games"))


def _win_islands(ends: DataFrame, keys: list[str], win_label: str) -> DataFrame:
    """Wins and ends of each island of ``keys``: a running count of non-winning ends
    (skew-safe per key) numbers the islands, and each island's wins form one streak."""
    is_win = F.coalesce(F.col("game_status") == win_label, F.lit(False))
    rows = bucketed_distinct(ends, keys, _seq_bucket(), [*keys, "game_status"])
    counted = running_aggregate(rows, keys, ["seq"], F.col("_bucket"),
                                F.when(is_win, 0).otherwise(1).cast("long"), "_island")
    return (counted.groupBy(*keys, "_island")
            .agg(F.count_if(is_win).alias("_wins"), F.count(F.lit(1)).alias("_ends")))


def _finished_games(events: DataFrame) -> DataFrame:
    return events.where(F.col("game_id").isNotNull() & F.col("user_id").isNotNull() & (F.col("action_type") == END))


def player_streaks(events: DataFrame, win_label: str = "WIN") -> DataFrame:
    """Per player, over finished games in log order (end rows, copies once):
    finished games, the longest run of consecutive ends recorded exactly as
    ``win_label`` and the run still going at the latest end."""
    return _win_islands(_finished_games(events), ["user_id"], win_label).groupBy("user_id").agg(
        F.sum("_ends").alias("finished"),
        F.max("_wins").alias("longest_win_streak"),
        F.max_by("_wins", "_island").alias("current_win_streak"))


def player_streaks_by_game_length(events: DataFrame, full_length: int = 9, win_label: str = "WIN") -> DataFrame:
    """Finished games and longest win streak per player, apart for games that ended before
    action ``full_length`` and for the others: shows whether short games distort streaks.

    Games of one kind neither break nor lengthen a streak of the other. Ends without an
    action number are left out."""
    ends = (_finished_games(events).where(F.col("action_number").isNotNull())
            .withColumn("ended_early", F.col("action_number") < full_length))
    return _win_islands(ends, ["user_id", "ended_early"], win_label).groupBy("user_id", "ended_early").agg(
        F.sum("_ends").alias("finished"), F.max("_wins").alias("longest_streak"))
