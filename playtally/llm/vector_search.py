"""Approximate search for the largest inner products with balanced posting lists.

Vectors get one more component that makes all of them equally long, so the largest
inner product becomes the smallest distance. A bounded sample is split in halves until
each part stands for at most ``list_size`` vectors; the means of the parts are the
centroids of the posting lists. A small graph in memory links each centroid to its
nearest ones and is walked to find the lists of a vector. Vectors near a boundary are
copied to several lists, and a query reads every list whose distance is within a ratio
of the nearest one. How many lists that takes grows with the table, so a bounded number
of queries is compared with all vectors first, and reading is widened until the lists
hold enough of their true neighbours. Every vector is indexed; lists that turn out long are cut into
slices, each searched on its own, so many equal vectors never meet in one task.

Scores are sums of products in double precision in component order, so equal vectors
score equally everywhere. Edge cases: vectors that are null, zero, of an unusual length
or hold null or non-finite components take no part; fewer candidates than asked for are
all returned; rows that repeat an id and its vector count once; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, stored

#: Vectors in the sample that the centroids come from, and most centroids held in memory.
SAMPLE, MAX_LISTS = 20_000, 4_000
#: Links per centroid, and entry points of a walk.
LINKS, ENTRIES = 16, 32
#: Queries compared with all vectors, and the share of their neighbours that reading must reach.
PROBES, RECALL = 200, 0.95
#: Vectors of one list that are searched together.
SLICE = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part, all of the usual length."""
    number = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0)).distinct()


def centroids(sample: np.ndarray, parts: int) -> np.ndarray:
    """Means of ``parts`` equally large parts, each found by cutting a larger one in half
    at the median between two centres."""
    todo, done = [(sample, parts)], []
    while todo:
        rows, n = todo.pop()
        if n <= 1 or len(rows) < 2:
            done.append(rows.mean(axis=0))
            continue
        far = rows[np.argmax(((rows - rows.mean(axis=0)) ** 2).sum(axis=1))]
        side = ((rows - far) ** 2).sum(axis=1)
        for _ in range(5):
            near = side <= np.median(side)
            if near.all():
                break
            step = rows[near].mean(axis=0) - rows[~near].mean(axis=0)
            side = -(rows @ step)
        order, cut = np.argsort(side, kind="stable"), len(rows) * (n // 2) // n
        todo += [(rows[order[:cut]], n // 2), (rows[order[cut:]], n - n // 2)]
    return np.array(done)


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest neighbours."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CentroidGraph:
        norms = (points ** 2).sum(axis=1)
        links = []
        for at in range(0, len(points), 256):
            distance = norms - 2 * points[at:at + 256] @ points.T
            links.append(np.argsort(distance, axis=1, kind="stable")[:, :LINKS + 1])
        return cls(points, np.concatenate(links))

    def nearest(self, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances of about the ``width`` nearest centroids of each row,
        nearest first: walk from the entry points to linked centroids until none is closer.
        Where a walk would touch as many centroids as there are, all are compared at once."""
        width = min(width, len(self.points))
        if width * LINKS >= len(self.points):
            distance = (self.points ** 2).sum(axis=1) - 2 * rows @ self.points.T + (rows ** 2).sum(axis=1)[:, None]
            ids = np.argsort(distance, axis=1, kind="stable")[:, :width]
            return ids, np.maximum(np.take_along_axis(distance, ids, 1), 0)
        entries = np.unique(np.linspace(0, len(self.points) - 1, max(ENTRIES, width)).astype(int))
        ids, distance = self._closest(rows, np.tile(entries, (len(rows), 1)), width)
        while True:
            wider = np.concatenate([ids, self.links[ids].reshape(len(rows), -1)], axis=1)
            new, distance = self._closest(rows, wider, width)
            if np.array_equal(new, ids):
                return ids, distance
            ids = new

    def _closest(self, rows: np.ndarray, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.sort(ids, axis=1)
        points = self.points[ids]
        distance = ((points - rows[:, None]) ** 2).sum(axis=2)
        distance[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(distance, order, 1)


def _lists(vectors: DataFrame, graph: CentroidGraph, longest: float, width: int, ratio: float,
           queries: bool) -> DataFrame:
    """``list, vec_id, embedding`` for the lists that each vector is stored in, or read by."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                rows = np.stack(part["embedding"].to_numpy()).astype(float)
                ids, distance = shared.value.nearest(_levelled(rows, longest, queries), width)
                row, column = np.nonzero(distance <= ratio ** 2 * distance[:, :1] + 1e-9 * longest ** 2)
                yield pd.DataFrame({"list": ids[row, column], "vec_id": part["vec_id"].to_numpy()[row],
                                    "embedding": part["embedding"].to_numpy()[row]})

    return vectors.mapInPandas(place, "list int, vec_id long, embedding array<float>")


def _levelled(rows: np.ndarray, longest: float, queries: bool) -> np.ndarray:
    """Rows with the component that makes stored vectors equally long; queries, whose own
    length does not change their ranking, are brought to that length and get a zero."""
    norms = (rows ** 2).sum(axis=1)
    if queries:
        return np.column_stack([rows * (longest / np.sqrt(norms))[:, None], np.zeros(len(rows))])
    return np.column_stack([rows, np.sqrt(np.maximum(longest ** 2 - norms, 0))])


def best_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> pd.DataFrame:
    """Each query's ``k`` largest inner products with ``rows``, ties to smaller ids, without itself."""
    order = np.argsort(ids, kind="stable")
    rows, ids, found = rows[order], ids[order], []
    for at in range(0, len(queries), 256):
        part, own = queries[at:at + 256], query_ids[at:at + 256]
        score = np.zeros((len(part), len(rows)))
        for a, b in zip(part.T, rows.T):
            score += np.multiply.outer(a, b)
        score[own[:, None] == ids] = -np.inf
        top = np.argsort(-score, axis=1, kind="stable")[:, :k]
        value = np.take_along_axis(score, top, 1)
        keep = value > -np.inf
        found.append(pd.DataFrame({"query_id": np.repeat(own, keep.sum(axis=1)), "vec_id": ids[top[keep]],
                                   "score": value[keep]}))
    return pd.concat(found)


def true_neighbours(vectors: DataFrame, probes: pd.DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id`` of the ``k`` largest inner products of each probe with all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        (np.stack(probes["embedding"].to_numpy()).astype(float), probes["vec_id"].to_numpy()))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            rows = np.stack(batch["embedding"].to_numpy()).astype(float)
            found.append(best_products(*shared.value, rows, batch["vec_id"].to_numpy(), k))
            ordered = pd.concat(found).sort_values(["score", "vec_id"], ascending=[False, True])
            found = [ordered.groupby("query_id").head(k)]
        yield from found

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (vectors.mapInPandas(best, "query_id long, vec_id long, score double")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "vec_id"))


def reading(vectors: DataFrame, queries: DataFrame, held: DataFrame, graph: CentroidGraph, longest: float, k: int,
            reads: int, ratio: float) -> tuple[int, float]:
    """``reads`` and ``ratio``, widened until the lists read hold ``RECALL`` of the true neighbours."""
    probes = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    if probes.empty:
        return reads, ratio
    truth = F.broadcast(true_neighbours(vectors, probes, k))
    places = held.select("list", "vec_id").join(truth, "vec_id").toPandas()  # at most PROBES * k * copies rows
    if places.empty:
        return reads, ratio
    rows = _levelled(np.stack(probes["embedding"].to_numpy()).astype(float), longest, True)
    ids, distance = graph.nearest(rows, len(graph.points))
    query = pd.Index(probes["vec_id"]).get_indexer(places["query_id"])
    places["place"] = np.argsort(ids, axis=1)[query, places["list"]]
    places["far"] = np.sqrt(distance[query, places["place"]] / np.maximum(distance[query, 0], 1e-9 * longest ** 2))
    reached = lambda kept: places[kept].groupby(["query_id", "vec_id"]).ngroups / pairs
    pairs = places.groupby(["query_id", "vec_id"]).ngroups
    while reads < len(graph.points) and reached(places["place"] < reads) < RECALL:
        reads = reads * 5 // 4 + 1
    while reached((places["place"] < reads) & (places["far"] <= ratio)) < min(RECALL, reached(places["place"] < reads)):
        ratio *= 1.1
    return reads, ratio


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, list_size: int = 256,
           copies: int = 4, copy_ratio: float = 1.05, reads: int = 64, read_ratio: float = 1.5) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``vec_id, embedding`` as ``usable`` returns them. A
    vector is stored in up to ``copies`` lists within ``copy_ratio`` of the nearest, and
    a query reads up to ``reads`` lists within ``read_ratio``, or more where ``reading``
    finds that these miss too many neighbours."""
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, longest = vectors.agg(F.count(F.lit(1)), F.sqrt(F.max(norm))).first()
    if not total:
        return spark.createDataFrame([], schema)
    ship_package(spark)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    parts = min(-(-total // list_size), MAX_LISTS, len(sample))
    points = _levelled(np.stack(sample["embedding"].to_numpy()).astype(float), longest, False)
    graph = CentroidGraph.build(centroids(points, parts))
    held = stored(_lists(vectors, graph, longest, copies, copy_ratio, False), "lists")
    reads, read_ratio = reading(vectors, queries, held, graph, longest, k, reads, read_ratio)
    asked = _lists(queries, graph, longest, reads, read_ratio, True)
    slices = held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    slices = stored(slices, "slices")  # one row per centroid, at most MAX_LISTS
    held = stored(held.join(F.broadcast(slices), "list").select(
        "list", F.pmod(F.hash("vec_id"), F.col("slices")).alias("slice"), "vec_id", "embedding"), "slices")
    asked = asked.join(F.broadcast(slices), "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "vec_id", "embedding")

    def compare(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stack = lambda rows: np.stack(rows["embedding"].to_numpy()).astype(float)
        return best_products(stack(mine), mine["vec_id"].to_numpy(), stack(theirs), theirs["vec_id"].to_numpy(), k)

    found = (asked.groupBy("list", "slice").cogroup(held.groupBy("list", "slice"))
             .applyInPandas(compare, "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
