"""Exactly-once change logs for streaming jobs.

``foreachBatch`` writes every micro-batch's output rows to its own folder
``batch_id=N`` with overwrite. Spark replays an uncommitted batch with the
same input after a restart, so the replay replaces the folder instead of
adding to it. The current table is, per key, the row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(path: str):
    """A ``foreachBatch`` function appending a batch to the change log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def _has_processing_time_timeout(stream: DataFrame) -> bool:
    plan = stream._jdf.queryExecution().logical().toString()
    return "ProcessingTimeTimeout" in plan


def run_stream(stream: DataFrame, sink_path: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True, query_name: str | None = None):
    """Start ``stream`` into a change log; with ``available_now`` process what
    is there now, then stop. Returns the finished (or running) query."""
    if available_now and _has_processing_time_timeout(stream):
        raise ValueError("state expiry needs a continuous trigger; use available_now=False")
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch(sink_path)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_changes(spark: SparkSession, sink_path: str, schema) -> DataFrame:
    """Every row the stream emitted, with its ``batch_id``."""
    return spark.read.schema(schema).parquet(sink_path)


def latest(spark: SparkSession, sink_path: str, keys: list[str], schema) -> DataFrame:
    """Per key, the row emitted by the newest batch that touched it."""
    changes = read_changes(spark, sink_path, schema)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
