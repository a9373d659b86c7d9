"""Mix sources to target weights by weighted fair queueing.

Every document is a packet of as many units as it has words. Within its source,
documents are queued in a fixed pseudo-random order, and the queue may be played
several times. A packet's virtual finish time is the number of words queued up to
its end divided by the target of its source. All packets of all sources are put in
order of finish time, and the mix takes them until the words of the budget are spent.
In that order sources advance in step with their targets. A packet that its source's
target falls into is queued as two, so that no source misses its target by a document.

Edge cases: a null text has no words; a null source is a source of its own; very long
texts may be taken in part; rows that share an id and a source queue one after the
other; an empty table gives an empty mix. Extra columns are ignored by ``schedule``
and kept by ``mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import running_aggregate
from ..session import stored
from .text import word_count

#: High bits of the shuffled position that cut a source's queue into pieces of bounded size.
QUEUE_BITS = 12
#: Pieces into which the common queue of all sources is cut for each unit of virtual time.
TIME_PIECES = 1 << 14


def targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words wanted from each source: ``source, source_size, target``.

    ``sizes`` has one row per source. Sources in code point order, null last, get
    ``weights`` in turn and share ``share`` times all words. A target stops at
    ``repeats`` times its source's size; what it leaves is shared again by weight.
    That is one water level for all: each target is the smaller of its limit and
    its weight times the level, which is the highest that any source can start
    after those with a lower limit per weight are full."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    rows = sizes.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("_weight"))
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(repeats)))
    order = [F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source")]
    everything = Window.partitionBy()
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward))
    return (rows.withColumn("_level", level)
            .select("source", "source_size",
                    F.least("_limit", F.col("_weight") * F.max("_level").over(everything)).alias("target")))


def _packets(queued: DataFrame, repeats: int) -> DataFrame:
    """One row per packet: its ``_words`` and its virtual finish ``_time``; one of no words
    for an empty document."""
    goal = F.round("target").cast("long")

    def play(turn: Column) -> Column:
        end = F.col("source_size") * turn + F.col("_end")
        early = F.greatest(F.lit(0), F.least("size", goal - end + F.col("size")))
        time = F.try_divide(end, "target")
        return F.array(F.struct(early.alias("words"), F.least(time, F.lit(1.0)).alias("time")),
                       F.struct((F.col("size") - early).alias("words"), time.alias("time")))

    plays = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), play))
    return (queued.withColumn("_packet", F.explode_outer(F.filter(plays, lambda packet: packet["words"] > 0)))
            .withColumns({"_words": F.coalesce("_packet.words", F.lit(0)), "_time": F.col("_packet.time")})
            .drop("_packet"))


def schedule(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             repeats: int = 2, seed: int = 7) -> DataFrame:
    """What the mix takes of each document, in the order in which it is first played.

    Returns ``doc_id, source, size, source_size, target, taken, finish_time``:
    ``taken`` counts words, repeats included, and ``finish_time`` is the virtual time
    at which the document is first played to its end (null in a source of no words).
    ``share`` must not exceed ``repeats``."""
    sized = stored(documents.select("doc_id", "source", word_count("text").alias("size"))
                   .withColumn("_place", F.xxhash64("doc_id", F.lit(seed)))
                   .withColumn("_row", F.monotonically_increasing_id()), "sizes")
    wanted = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                            weights, share, repeats), "targets")
    budget = wanted.agg(F.sum(F.round("target").cast("long"))).first()[0] or 0
    queued = running_aggregate(sized, ["source"], ["_place", "doc_id", "size"],
                               F.shiftright("_place", 64 - QUEUE_BITS), F.col("size"), "_end").drop("_bucket")
    wanted = wanted.withColumnRenamed("source", "_source")
    packets = stored(_packets(queued.join(wanted, F.col("source").eqNullSafe(F.col("_source"))), repeats), "packets")
    spent = running_aggregate(packets, [], ["_time", "source", "_end", "_row"],
                              F.floor(F.col("_time") * TIME_PIECES), F.col("_words"), "_spent")
    taken = F.greatest(F.lit(0), F.least("_words", F.lit(budget) - F.col("_spent") + F.col("_words")))
    return (spent.groupBy("_row", "doc_id", "source", "size", "source_size", "target",
                          F.try_divide("_end", "target").alias("finish_time"))
            .agg(F.sum(taken).alias("taken"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "finish_time")
            .orderBy("finish_time", "doc_id"))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        repeats: int = 2, seed: int = 7) -> DataFrame:
    """The mixed documents themselves, range-sorted by virtual finish time.

    Documents are not cut: each appears as often as the mix takes at least half of
    it, so up to ``repeats`` times. Rows that share an id are taken alike."""
    plays = (schedule(documents, weights, share, repeats, seed)
             .where("size > 0")
             .groupBy("doc_id").agg(
                 F.max(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias("plays"),
                 F.min("finish_time").alias("first"),
                 F.max(F.col("source_size") / F.col("target")).alias("round"))
             .where("plays > 0").withColumnRenamed("doc_id", "id"))
    rows = documents.select(F.struct("*").alias("row")).join(plays, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return (rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("plays") - 1)))
            .orderBy(F.col("first") + F.col("turn") * F.col("round"), "id").select("row.*"))
