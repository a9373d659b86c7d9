"""Per-game reports and data-quality profiles of the game log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import dealt_out, distinct_by

START, END = "gameStart", "gameEnd"
MOVE, SPECIAL = "Move", "specialMove"
# The four special moves of the game, in the order the reports list them.
SPECIAL_MOVES = ("Shuffle", "Clear", "Invert", "Rotate")
WIN, LOSS = "WIN", "LOSS"
OUTCOME_THRESHOLD = 40


def game_rows(events: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a game and an action object, copies (same seq) counted once,
    projected to ``columns`` (plus ``seq``). With ``game_id`` among them, the rows of a
    game, which are few, lie in one task, so that grouping by it moves nothing again."""
    rows = events.where(F.col("game_id").isNotNull() & F.col("has_action"))
    if "game_id" in columns:
        return dealt_out(rows.select("seq", *columns), events, "game_id").distinct()
    return distinct_by(rows, "seq", columns)


def game_states(events: DataFrame) -> DataFrame:
    """Current state of every (game, player): points from the deltas of every
    row but starts and ends, last action number, specials used, and whether
    no end has been seen. Late rows after the end still count."""
    t = F.col("action_type")
    rows = game_rows(events, ["game_id", "user_id", "action_type", "points_added", "action_number"])
    return (rows.groupBy("game_id", "user_id").agg(
        F.sum(F.when(t.isin(START, END), F.lit(0))
              .otherwise(F.coalesce(F.col("points_added"), F.lit(0))).cast("long")).alias("points"),
        F.max("action_number").alias("last_action"),
        F.count_if(t == SPECIAL).alias("specials_used"),
        (~F.bool_or(F.coalesce(t == END, F.lit(False)))).alias("is_open")))


def game_summaries(events: DataFrame) -> DataFrame:
    """One row per game: smallest player id, action counts, started/finished
    flags, and points and status of the last end (largest number, then seq)."""
    t = F.col("action_type")
    is_end = F.coalesce(t == END, F.lit(False))
    last_end = F.max(F.when(is_end, F.struct(
        F.col("action_number"), F.col("seq"), F.col("points"), F.col("game_status"))))
    rows = game_rows(events, ["game_id", "user_id", "action_type", "action_number", "points",
                              "game_status"])
    return (rows.groupBy("game_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(t == MOVE).alias("moves"),
        F.count_if(t == SPECIAL).alias("specials"),
        F.bool_or(F.coalesce(t == START, F.lit(False))).alias("started"),
        F.bool_or(is_end).alias("finished"),
        last_end.alias("_last_end"),
        F.max("action_number").alias("last_action"))
        .select("game_id", "user_id", "actions", "moves", "specials", "started", "finished",
                F.col("_last_end.points").alias("final_points"),
                F.col("_last_end.game_status").alias("end_status"),
                "last_action"))


def special_move_usage(events: DataFrame) -> DataFrame:
    """Uses of each special move per game and whether all four are spent."""
    special = F.col("action_type") == SPECIAL
    move = F.col("special_move")
    counts = [F.count_if(special & (move == m)).alias(m.lower()) for m in SPECIAL_MOVES]
    other = F.count_if(special & (move.isNull() | ~move.isin(*SPECIAL_MOVES))).alias("other_moves")
    out = (game_rows(events, ["game_id", "action_type", "special_move"])
           .groupBy("game_id").agg(*counts, other))
    exhausted = F.lit(True)
    for m in SPECIAL_MOVES:
        exhausted = exhausted & (F.col(m.lower()) >= 1)
    return out.withColumn("exhausted", exhausted)


def special_move_popularity(events: DataFrame) -> DataFrame:
    """Per special move (null a group): uses, games and mean points added."""
    return (game_rows(events, ["game_id", "action_type", "special_move", "points_added"])
            .where(F.col("action_type") == SPECIAL)
            .groupBy(F.col("special_move").alias("move")).agg(
                F.count(F.lit(1)).alias("uses"),
                F.countDistinct("game_id").alias("games"),
                F.avg("points_added").alias("mean_points_added")))


def points_added_histogram(events: DataFrame) -> DataFrame:
    """Per points delta (null a group): regular and special moves."""
    t = F.col("action_type")
    return (game_rows(events, ["action_type", "points_added"])
            .where(t.isin(MOVE, SPECIAL)).groupBy("points_added")
            .agg(F.count_if(t == MOVE).alias("moves"), F.count_if(t == SPECIAL).alias("specials")))


def _end_rows(events: DataFrame, columns: list[str]) -> DataFrame:
    return distinct_by(events.where(F.col("game_id").isNotNull() & (F.col("action_type") == END)),
                       "seq", columns)


def game_length_distribution(events: DataFrame) -> DataFrame:
    """Finished games per end action number, by recorded outcome."""
    status = F.col("game_status")
    return (_end_rows(events, ["action_number", "game_status"])
            .where(F.col("action_number").isNotNull())
            .groupBy("action_number").agg(
                F.count(F.lit(1)).alias("games"),
                F.count_if(status == WIN).alias("wins"),
                F.count_if(status == LOSS).alias("losses"))
            .withColumn("other", F.col("games") - F.col("wins") - F.col("losses")))


def outcome_rule(points, threshold: int = OUTCOME_THRESHOLD):
    """``WIN`` when the final score is above ``threshold`` or below its negative."""
    return (F.when(points.isNull(), F.lit(None).cast("string"))
            .when(F.abs(points.cast("long")) > threshold, F.lit(WIN)).otherwise(F.lit(LOSS)))


def game_outcomes(events: DataFrame, threshold: int = OUTCOME_THRESHOLD) -> DataFrame:
    """Outcome each end should have by the game's rule, beside the recorded one."""
    outcome = outcome_rule(F.col("points"), threshold)
    return (_end_rows(events, ["game_id", "user_id", "points", "game_status"]).select(
        "seq", "game_id", "user_id", "points", F.col("game_status").alias("recorded"),
        outcome.alias("outcome"))
        .withColumn("agrees", F.col("recorded") == F.col("outcome")))


def approx_game_length_quantiles(events: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of end action numbers (rank error 1/accuracy)."""
    probs = [float(p) for p in probabilities]
    q = (_end_rows(events, ["action_number"]).where(F.col("action_number").isNotNull())
         .agg(F.percentile_approx("action_number", probs, accuracy).alias("values")))
    return (q.select(F.posexplode("values").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                    F.col("value").cast("int").alias("value")))


def action_type_profile(events: DataFrame) -> DataFrame:
    """Every action type as written (null action or type one group), with rows,
    games, rows carrying a delta, and its share of all rows."""
    total = events.agg(F.count(F.lit(1))).scalar()
    return (events.groupBy("action_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("game_id").alias("games"),
        F.count("points_added").alias("with_points_added"))
        .withColumn("share", F.col("rows") / total))


def duplicate_game_actions(events: DataFrame) -> DataFrame:
    """Seq values written more than once, with their number of copies."""
    return (events.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
