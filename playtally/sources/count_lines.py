"""Word-count text lines (``word<TAB>count``) written by earlier counting jobs.

Trailing tabs are deleted, then the line is split at every tab. A line is
valid with exactly two fields whose second is a decimal integer (optional
sign, ASCII digits, no spaces) within 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COUNT = r"^[+-]?[0-9]+\z"


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Add ``word``, ``n`` and ``reason`` (null, "fields" or "count")."""
    fields = F.split(F.regexp_replace(F.col("line"), "\t+$", ""), "\t", -1)
    raw_count = fields.getItem(1)
    n = F.when(raw_count.rlike(_COUNT), raw_count.try_cast("long"))
    return (lines.withColumn("_fields", fields)
            .withColumn("word", F.col("_fields").getItem(0))
            .withColumn("n", F.when(F.size("_fields") == 2, n))
            .withColumn("reason", F.when(F.size("_fields") != 2, F.lit("fields"))
                        .when(F.col("n").isNull(), F.lit("count")))
            .drop("_fields"))


def read_count_lines(lines: DataFrame) -> DataFrame:
    """Valid lines: ``file_name, line_no, word, n``."""
    return (parse_count_lines(lines).where(F.col("reason").isNull())
            .select("file_name", "line_no", "word", "n"))


def count_line_rejects(lines: DataFrame) -> DataFrame:
    return (parse_count_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of every line of the count files under ``path``."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"),
                                        F.col("value").alias("line"))
