"""Predict from a game's opening whether it ends as a WIN.

Features come from the first eight actions of each game in game order
(action number, then seq): points after them, the absolute points, the
numbers of regular and special moves, the largest swing and the number of
actions seen. The label of a finished game is its recorded status of the
last end row, ``WIN`` or not. A logistic regression (Spark ML, trained by
distributed aggregation) is fitted on finished games whose id hashes into
the training split and scored on every game, so the held-out split
measures accuracy on games the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .games import END, MOVE, SPECIAL, START
from .sequence import in_game, numbered_game_rows

OPENING_ACTIONS = 8
HOLDOUT_BUCKETS = 5
FEATURES = ["points_open", "abs_points_open", "moves_open", "specials_open", "max_swing",
            "actions_open"]


def opening_features(events: DataFrame, opening: int = OPENING_ACTIONS) -> DataFrame:
    """Per game: features of its first ``opening`` actions, finished flag and label."""
    rows = numbered_game_rows(events, ["action_type", "points_added", "game_status"])
    ranked = rows.withColumn("_ordinal", F.row_number().over(in_game()))
    t = F.col("action_type")
    delta = F.when(t.isin(START, END), F.lit(0)).otherwise(F.coalesce(F.col("points_added"), F.lit(0)))
    early = F.col("_ordinal") <= opening
    last_end = F.max(F.when(t == END, F.struct("action_number", "seq", "game_status")))
    per_game = ranked.groupBy("game_id").agg(
        F.sum(F.when(early, delta).otherwise(0)).cast("double").alias("points_open"),
        F.count_if(early & (t == MOVE)).cast("double").alias("moves_open"),
        F.count_if(early & (t == SPECIAL)).cast("double").alias("specials_open"),
        F.coalesce(F.max(F.when(early, F.abs(delta))), F.lit(0)).cast("double").alias("max_swing"),
        F.count_if(early).cast("double").alias("actions_open"),
        last_end.alias("_end"))
    return per_game.select(
        "game_id", "points_open", F.abs("points_open").alias("abs_points_open"), "moves_open",
        "specials_open", "max_swing", "actions_open",
        F.col("_end").isNotNull().alias("finished"),
        F.when(F.col("_end").isNotNull(),
               F.coalesce(F.col("_end.game_status") == "WIN", F.lit(False))).alias("won"))


def _split(game_id) -> F.Column:
    return F.when(F.abs(F.xxhash64(game_id)) % HOLDOUT_BUCKETS == 0, "test").otherwise("train")


def outcome_from_opening(events: DataFrame, opening: int = OPENING_ACTIONS) -> DataFrame:
    """``game_id, finished, won, split, p_win`` for every game with an action
    number: the model's chance of a WIN from the opening alone."""
    feats = stored(opening_features(events, opening).withColumn(
        "split", F.when(F.col("finished"), _split(F.col("game_id"))).otherwise("unfinished")), "openings")
    train = feats.where(F.col("split") == "train").withColumn("label", F.col("won").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select("game_id", "finished", "won", "split",
                         vector_to_array("probability").getItem(1).alias("p_win"))


def holdout_accuracy(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy and base rate on the held-out finished games."""
    test = predictions.where(F.col("split") == "test")
    hit = ((F.col("p_win") >= threshold) == F.col("won")).cast("double")
    return test.agg(F.avg(hit).alias("accuracy"),
                    F.avg(F.col("won").cast("double")).alias("win_rate"),
                    F.count(F.lit(1)).alias("games"))
