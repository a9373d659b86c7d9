"""How many games are open at once along the game log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import running_aggregate
from .games import END, START

STRETCH = 10_000
LIMIT = 10_000


def concurrent_games(events: DataFrame, stretch: int = STRETCH, limit: int = LIMIT) -> DataFrame:
    """Per stretch of log positions that holds any row: games ``opened`` and ``closed``,
    ``open_at_end``, the ``peak`` and whether it is ``over_limit``.

    A game is open from its first start up to its first end. Changes are summed within each
    stretch, and only one row per stretch is carried along the log."""
    first = lambda kind: F.min(F.when(F.col("action_type") == kind, F.col("seq")))
    games = (events.where(F.col("game_id").isNotNull() & F.col("action_type").isin(START, END))
             .groupBy("game_id").agg(first(START).alias("start"), first(END).alias("end"))
             .where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") > F.col("start")))))
    change = lambda at, opened, closed: F.struct(F.col(at).alias("place"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    changes = games.select(F.explode(F.array(change("start", 1, 0), change("end", 0, 1))).alias("c")).select("c.*").where(
        "place is not null")
    in_stretch = F.floor(F.col("place") / stretch)
    # The first position of each stretch counts even if nothing changes there.
    begins = (events.select(F.floor(F.col("seq") / stretch).alias("stretch")).distinct()
              .select((F.col("stretch") * stretch).alias("place"), F.lit(0).alias("opened"), F.lit(0).alias("closed")))
    places = changes.unionByName(begins).groupBy(in_stretch.alias("stretch"), "place").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    now = F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("stretch").orderBy("place"))
    stretches = places.withColumn("now", now).groupBy("stretch").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("now").alias("top")).withColumn("log", F.lit(0))
    carried = running_aggregate(stretches, ["log"], ["stretch"], F.shiftright("stretch", 16),
                                F.col("opened") - F.col("closed"), "open_at_end")
    peak = F.col("open_at_end") - F.col("opened") + F.col("closed") + F.col("top")
    return carried.select("stretch", "opened", "closed", "open_at_end", peak.alias("peak"), (peak > limit).alias("over_limit"))
