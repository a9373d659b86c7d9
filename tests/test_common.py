"""Shared building blocks against brute-force answers."""

import random

from pyspark.sql import functions as F

from playtally.operators import common


def _rows(spark, n=600, keys=3, seed=4):
    rng = random.Random(seed)
    data = [(i, f"k{rng.randrange(keys)}", rng.randint(-5, 5)) for i in range(n)]
    return data, spark.createDataFrame(data, "seq long, key string, v long").repartition(5)


def test_running_sum_and_exclusive_max_across_many_buckets(spark):
    data, df = _rows(spark)
    bucket = F.shiftright("seq", 3)
    summed = common.running_aggregate(df, ["key"], ["seq"], bucket, F.col("v"), "s")
    maxed = common.running_aggregate(df, ["key"], ["seq"], bucket, F.col("v"), "m",
                                     how="max", inclusive=False)
    got_sum = {r.seq: r.s for r in summed.collect()}
    got_max = {r.seq: r.m for r in maxed.collect()}
    totals, best = {}, {}
    for seq, key, v in sorted(data):
        assert got_max[seq] == best.get(key)
        totals[key] = totals.get(key, 0) + v
        best[key] = v if key not in best else max(best[key], v)
        assert got_sum[seq] == totals[key]


def test_top_k_keeps_every_tie_and_ranks_by_strictly_larger(spark):
    values = [9, 9, 7, 7, 7, 5, 1] + [0] * 50
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, n long")
    got = sorted((r.rank, r.n) for r in common.top_k_with_ties(df, "n", 3).collect())
    assert got == [(1, 9), (1, 9), (3, 7), (3, 7), (3, 7)]
    assert common.top_k_with_ties(df, "n", 8).count() == 57


def test_top_with_ties_per_group(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 2), ("a", "z", 1), ("b", "w", 1)],
                               "g string, w string, n long")
    got = sorted(tuple(r) for r in common.top_with_ties(df, ["g"], "n").select("g", "w", "n").collect())
    assert got == [("a", "x", 2), ("a", "y", 2), ("b", "w", 1)]
