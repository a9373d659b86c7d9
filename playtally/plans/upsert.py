"""Keep a stored summary table current by merging batches into it.

The table is a folder of numbered snapshots. A merge reads the newest
committed snapshot, combines it with the batch's aggregate by a full outer
join on the key, and writes the next snapshot with the list of merged batch
ids beside it; a commit marker written last makes it visible. Readers keep
using the previous snapshot while a merge runs, and a batch id already in
the list makes the merge a no-op, so a rerun after a failure changes
nothing. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import players, words

COMMIT_MARKER = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot numbers under ``root``, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{COMMIT_MARKER}")):
            found.append(int(name[2:]))
    return sorted(found)


def _snapshot(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot (empty with ``schema`` before the first merge)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{_snapshot(root, versions[-1])}/data")


def merged_batches(spark: SparkSession, root: str) -> set[str]:
    versions = _versions(spark, root)
    if not versions:
        return set()
    rows = spark.read.schema("batch_id string").parquet(f"{_snapshot(root, versions[-1])}/batches")
    return {r.batch_id for r in rows.collect()}


def merge_batch(spark: SparkSession, root: str, batch_id: str, batch: DataFrame, key: str,
                schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> bool:
    """Merge one batch aggregate; returns False when ``batch_id`` was merged before.

    ``combine`` receives the full outer join of the stored rows (columns
    prefixed ``old_``) and the batch rows (prefixed ``new_``) on ``key`` and
    returns rows with ``schema``'s columns.
    """
    versions = _versions(spark, root)
    done = merged_batches(spark, root)
    if batch_id in done:
        return False
    current = read_table(spark, root, schema)
    old = current.select(*[F.col(c).alias(c if c == key else f"old_{c}") for c in current.columns])
    new = batch.select(*[F.col(c).alias(c if c == key else f"new_{c}") for c in batch.columns])
    merged = combine(old.join(new, key, "full_outer")).select(*schema.fieldNames())
    target = _snapshot(root, (versions[-1] if versions else 0) + 1)
    merged.write.mode("overwrite").parquet(f"{target}/data")
    ids = spark.createDataFrame([(b,) for b in sorted(done | {batch_id})], "batch_id string")
    ids.coalesce(1).write.mode("overwrite").parquet(f"{target}/batches")
    spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1).write.mode(
        "overwrite").text(f"{target}/{COMMIT_MARKER}")
    return True


PLAYER_SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("moves", T.LongType()),
    T.StructField("regular", T.LongType()), T.StructField("special", T.LongType()),
    T.StructField("score", T.LongType()), T.StructField("per_move", T.LongType()),
])
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("n", T.LongType())])


def _add(name: str) -> Column:
    return (F.coalesce(F.col(f"old_{name}"), F.lit(0))
            + F.coalesce(F.col(f"new_{name}"), F.lit(0))).cast("long").alias(name)


def _combine_players(joined: DataFrame) -> DataFrame:
    summed = joined.select("user_id", _add("regular"), _add("special"), _add("score"))
    return summed.select("user_id", (F.col("regular") + F.col("special")).alias("moves"),
                         "regular", "special", "score",
                         F.expr("score div nullif(regular + special, 0)").alias("per_move"))


def upsert_player_summaries(spark: SparkSession, root: str, batch_id: str,
                            events: DataFrame) -> bool:
    """Merge a batch of the game log into the stored per-player summaries."""
    batch = players.player_summaries(events).select("user_id", "regular", "special", "score")
    return merge_batch(spark, root, batch_id, batch, "user_id", PLAYER_SUMMARY_SCHEMA,
                       _combine_players)


def upsert_word_counts(spark: SparkSession, root: str, batch_id: str, messages: DataFrame) -> bool:
    """Merge a batch of messages into the stored word counts."""
    return merge_batch(spark, root, batch_id, words.word_counts(messages), "word",
                       WORD_COUNT_SCHEMA, lambda j: j.select("word", _add("n")))
