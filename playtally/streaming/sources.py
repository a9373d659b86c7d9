"""Streaming readers of the landed logs (files arriving in a folder)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import GAME_WIRE, MESSAGE_FLAT_COLUMNS
from ..session import ship_package
from ..sources.tables import flatten_game_actions, flatten_messages

GAME_ACTIONS_SCHEMA = T.StructType(list(GAME_WIRE.fields) + [T.StructField("seq", T.LongType())])
MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("user", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("recipient", T.StringType()),
    T.StructField("in_response", T.LongType()), T.StructField("text", T.StringType()),
])
RECORDS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def game_action_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Flat game actions from Parquet files arriving under ``path``."""
    return flatten_game_actions(_parquet_stream(spark, path, GAME_ACTIONS_SCHEMA, max_files_per_trigger))


def message_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return flatten_messages(_parquet_stream(spark, path, MESSAGES_SCHEMA, max_files_per_trigger)
                            ).select(*MESSAGE_FLAT_COLUMNS)


def record_stream(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw record rows (``seq, file_name, body``) from arriving record files."""
    return _parquet_stream(spark, path, RECORDS_SCHEMA, max_files_per_trigger)


def record_and_rest(text: str) -> tuple[str, str]:
    """The record that starts ``text`` and ends with the next line starting with ``}``, and what follows."""
    closing = text.find("\n}")
    end = text.find("\n", closing + 1) if closing >= 0 else -1
    return (text, "") if end < 0 else (text[:end + 1], text[end + 1:])


BODIES = pa.schema([("file_name", pa.string()), ("body", pa.string())])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and other text of rows that end where a line starts with an opening brace."""
    current = None
    for batch in batches:
        names, bodies = [], []
        for path, start, name, text in zip(*[column.to_pylist() for column in batch.columns]):
            begins_file = start == 0 and current != (path, start)
            current = (path, start)
            text = text if begins_file else "{" + text
            for body in record_and_rest(text) if text.startswith("{") else (text,):
                if body:
                    names.append(name)
                    bodies.append(body)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(bodies, pa.string())], schema=BODIES)


def raw_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records (``file_name, body``) from pretty-printed text files arriving under ``path``.

    A record starts at a line that begins with ``{``. Spark splits the text there, so large
    files are read by several tasks and records may span any number of lines. Text outside
    of records is returned as bodies of its own, which no check accepts."""
    ship_package(spark)
    reader = spark.readStream.option("lineSep", "\n{")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.text(path).select(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                                    F.col("_metadata.file_name"), "value")
    return rows.mapInArrow(_bodies, "file_name string, body string")
