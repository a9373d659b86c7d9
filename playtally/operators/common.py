"""Building blocks shared by the reports: de-duplication, top-k with ties,
global positions and skew-safe running aggregates.

Running aggregates ("in game order", "in log order per player") are the
places where a plain ``Window.partitionBy(key)`` would send one hot key to
a single task. ``running_aggregate`` instead cuts every key's ordered rows
into buckets of a coarse, order-preserving bucket expression, aggregates
each bucket (map-side combined), carries a prefix across the small bucket
table and finishes inside each (key, bucket) pair. Work per task is bounded
by the bucket size, not by the size of the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


SEQ_SPREAD_BITS = 16
#: Rows of a log that one task de-duplicates, sorts and aggregates, on average.
TASK_ROWS = 1 << 19


def dealt_out(rows: DataFrame, log: DataFrame, *keys: str, task_rows: int | None = None) -> DataFrame:
    """``rows``, selected from ``log``, hash-partitioned by ``keys``.

    The number of tasks follows the length of the log, so that the memory of a task does
    not grow with it. It is always stated: partitions whose number is left to the session
    are merged by adaptive execution until few tasks hold the whole log. Counting a
    Parquet table's rows reads no column."""
    spark = log.sparkSession
    tasks = 1 + log.count() // (task_rows or TASK_ROWS)
    fewest = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(max(tasks, fewest), *keys)


def distinct_by(df: DataFrame, key: str, columns: list[str],
                group: str | None = None) -> DataFrame:
    """One row per ``key`` with the given ``columns``.

    Rows sharing the key are identical copies in these logs, so de-duplicating
    the projection on all its columns is the same as keeping one row per key.
    Projecting first keeps the Parquet scan pruned, and a distinct over plain
    columns is a hash aggregate, where ``dropDuplicates`` on one key would need
    sort-based ``first()`` buffers.

    With ``group`` (the column a report aggregates by next), rows are first
    hash-partitioned by that column and a coarse bucket of ``key``, and the
    copies are removed on the receiving side: copies share both, no map-side
    pass over every row is spent on the few copies, and a hot group is still
    spread over its key buckets."""
    wanted = [key] + [c for c in columns if c != key]
    if group is None:
        return df.select(*wanted).distinct()
    spread = F.shiftright(F.col(key), SEQ_SPREAD_BITS).alias("_spread")
    return dealt_out(df.select(*wanted, spread), df, group, "_spread").distinct().drop("_spread")


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly larger measure) is
    at most ``k``; every row tied at the cut is kept.

    The k-th largest value comes from a distributed top-k (no global sort);
    the ranks are computed on at most ``k`` distinct values, so the small
    rank table is broadcast with a proven bound.
    """
    cut = df.select(measure).orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure)).scalar()
    kept = df.where(F.col(measure) >= cut)
    levels = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(F.col(measure).desc())
                                 .rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select(measure, (F.lit(1) + F.coalesce(before, F.lit(0))).cast("long").alias(rank_col))
    return kept.join(F.broadcast(levels), measure)


def top_with_ties(df: DataFrame, by: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the largest in their ``by`` group; every
    tie is kept (``row_number`` would keep one).

    The group maxima come from a map-side-combined aggregation and are
    joined back on (group, value); unlike a window over each group, the join
    can be broadcast when small or split by adaptive skew handling when one
    group is hot."""
    best = df.groupBy(*by).agg(F.max(measure).alias(measure))
    return df.join(best, [*by, measure])


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based consecutive positions in the total order ``order``.

    Range partitioning puts the rows in key order across partitions; each
    partition is sorted locally and numbered, and a partition's offset is
    the row count of the partitions before it (one row per partition). The
    numbered data is checkpointed so that both passes see the same
    partitioning even after a lost executor. ``order`` must be a total
    order (break ties with a unique column).
    """
    checkpoint_dir(df.sparkSession)
    numbered = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local_index + 1).cast("long"))
            .drop("_part", "_row", "_offset"))


def bucketed_distinct(df: DataFrame, keys: list[str], bucket: Column, columns: list[str],
                      key: str = "seq") -> DataFrame:
    """One row per ``key`` (copies are identical), with a ``_bucket`` column,
    hash-partitioned by ``keys`` and ``_bucket``.

    Partitioning before de-duplicating lets the distinct, the per-bucket
    totals and the per-(key, bucket) window of ``running_aggregate`` share one
    exchange of the rows; a hot key is still spread over its buckets."""
    wanted = [key] + [c for c in columns if c != key]
    return dealt_out(df.select(*wanted, bucket.alias("_bucket")), df, *keys, "_bucket").distinct()


def _join_on_keys(rows: DataFrame, per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with a table aggregated from them, on ``keys``.

    Null-safe key equality keeps the optimizer from inferring extra null
    filters on the ``rows`` branch only; both branches then stay identical
    below the aggregation and share one scan and one exchange."""
    renamed = per_bucket.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                                *[c for c in per_bucket.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_key_{i}"]) for i, k in enumerate(keys)]
    return rows.join(renamed, cond).drop(*[f"_key_{i}" for i in range(len(keys))])


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    if "_bucket" in df.columns:
        return df
    return df.withColumn("_bucket", bucket)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                      value: Column, out: str, how: str = "sum",
                      inclusive: bool = True) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` over each key's rows in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (for
    example ``seq >> 16``); pass ``F.col("_bucket")`` for rows prepared by
    ``bucketed_distinct``. ``inclusive`` includes the current row; otherwise
    only strictly earlier rows count (null when there are none).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    staged = _with_bucket(df, bucket).withColumn("_value", value)
    totals = staged.groupBy(*keys, "_bucket").agg(agg("_value").alias("_bucket_value"))
    prior = agg("_bucket_value").over(Window.partitionBy(*keys).orderBy("_bucket")
                                      .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select(*keys, "_bucket", prior.alias("_carry"))
    frame_end = Window.currentRow if inclusive else -1
    within = agg("_value").over(Window.partitionBy(*keys, "_bucket").orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, frame_end))
    joined = _join_on_keys(staged, carried, [*keys, "_bucket"])
    if how == "sum":
        if inclusive:
            result = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(within, F.lit(0))
        else:
            result = F.when(F.col("_carry").isNull() & within.isNull(), None).otherwise(
                F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(within, F.lit(0)))
    else:
        result = F.greatest(F.col("_carry"), within)
    return joined.withColumn(out, result).drop("_value", "_carry")
