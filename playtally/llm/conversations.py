"""Repair of conversations whose turns were lost, emptied, cut short, repeated or mislabelled.

A well-formed conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. A turn may be kept, given the role that is due,
or deleted, and empty turns of the role that is due may be inserted. Blank and repeated
turns are always deleted. The cheapest edits win, and of equally cheap ones those whose
letters (D, I, K, R) come first in ASCII order.

The edits are found by dynamic programming over the role due next. Costs to the end of
the conversation are computed backwards and stored only at every so many turns (the
square root of their number); walking forward, the costs between two such checkpoints
are computed again. One letter a turn is all that a conversation gathers in one place;
its texts stream past once, sorted, when the edits are applied.

Turns are ordered by turn number, nulls first, then by role and text (the first 64
characters, then a digest).

Edge cases: a null role or text is read as one space, so such a turn is mislabelled or
blank; a null ``conv_id`` is a conversation of its own; rows that are equal are
repeated turns; a conversation may lose all its turns, its audit then has only
deletions; an empty table gives empty results. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package, stored

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn of the role that is due, which is the user unless a user has just spoken.
DUE = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 60
#: One letter per turn: its role's initial (o: any other role), by what is wrong with the turn.
SOUND, SHORT, GONE = "suao", "SUAO", "1234"
INITIAL = str.maketrans(SHORT + GONE, SOUND + SOUND)
#: Turns whose letters are put together before those of the whole conversation, as a power of two.
BLOCK_BITS = 16


def _with_inserts(costs: tuple) -> tuple:
    """Costs per state when turns may be inserted first."""
    user = min(costs[USER], costs[ASSISTANT] + INSERT)
    assistant = min(costs[ASSISTANT], costs[USER] + INSERT)
    return min(costs[START], user + INSERT), min(costs[SYSTEM], user + INSERT), user, assistant


END = _with_inserts((0, NEVER, NEVER, 0))


def _options(turn: str, state: int, after: tuple) -> list[tuple[str, int, int]]:
    """Edits of one turn in ASCII order: letter, cost to the end, next state."""
    options = [("D", DELETE + after[state], state)]
    if turn not in GONE:
        extra, kept = CUT_SHORT * (turn in SHORT), KEPT.get((state, turn.lower()))
        if kept:
            options.append(("K", extra + after[kept], kept))
        options.append(("R", extra + REROLE + after[DUE[state]], DUE[state]))
    return options


def _before(turn: str, after: tuple) -> tuple:
    return _with_inserts(tuple(min(cost for _, cost, _ in _options(turn, s, after)) for s in range(4)))


@lru_cache(maxsize=10_000)
def edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation given as turn letters."""
    step = isqrt(len(turns)) + 1
    costs, checkpoints = END, {}
    for start in reversed(range(0, len(turns), step)):
        checkpoints[start] = costs
        for turn in reversed(turns[start:start + step]):
            costs = _before(turn, costs)
    total, state, letters = costs[START], START, []
    for start in range(0, len(turns), step):
        block = turns[start:start + step]
        after = [checkpoints[start]]
        for turn in reversed(block):
            after.append(_before(turn, after[-1]))
        for turn in block:
            here = after.pop()
            options = _options(turn, state, after[-1])
            # A deletion goes first; otherwise an insertion comes before keeping or renaming.
            while options[0][1] != here[state] and INSERT + here[DUE[state]] == here[state]:
                letters.append("I")
                state = DUE[state]
                options = _options(turn, state, after[-1])
            letter, _, state = next(o for o in options if o[1] == here[state])
            letters.append(letter)
    while state not in (START, ASSISTANT):
        letters.append("I")
        state = DUE[state]
    return total, "".join(letters)


@F.pandas_udf(T.StructType().add("cost", "long").add("audit", "string").add("illegal", "long"))
def _repair(turns: pd.Series) -> pd.DataFrame:
    rows = []
    for letters in turns:
        roles = letters.translate(INITIAL)
        rows.append((*edits(letters), sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal"])


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with the columns that order them."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                                F.substring(text, 1, 64).alias("head"), F.unhex(F.md5(text)).alias("digest"))


def _letter(gone: Column, short: Column) -> Column:
    kind = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    kind = F.when(F.col("role") == "", 4).otherwise(kind)
    letters = F.when(gone, GONE).when(short, SHORT).otherwise(SOUND)
    return F.substring(letters, kind, F.lit(1))


def audits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated`` (each counted under the first that applies), ``illegal``
    neighbours, and ``cost`` and ``audit``, the letters of the cheapest edits in order."""
    ship_package(conversations.sparkSession)
    visible = F.rtrim("text", F.lit(BLANKS))
    marks = _turns(conversations).select(
        "conv_id", "turn", "role", "head", "digest", (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("short"), F.monotonically_increasing_id().alias("copy"))
    # The input position spreads equal rows; it decides nothing else.
    order = ["conv_id", "turn", "role", "head", "digest", "copy"]
    marks = stored(marks.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv_id", "turn", "role", "digest", "blank", "short",
                           F.monotonically_increasing_id().alias("place")), "turns")
    again = (marks.where("not blank").groupBy("conv_id", "role", "digest")
             .agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "_first"))
    found = marks.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role"))
                       & (F.col("digest") == F.col("_digest")), "left")
    duplicate = F.coalesce(~F.col("blank") & (F.col("place") > F.col("_first")), F.lit(False))
    rows = found.select("conv_id", "turn", "place", "blank", duplicate.alias("duplicate"),
                        (F.col("short") & ~F.col("blank") & ~duplicate).alias("truncated"),
                        _letter(F.col("blank") | duplicate, F.col("short")).alias("letter"))

    def joined(place: str, letters: str) -> Column:
        placed = F.sort_array(F.collect_list(F.struct(place, letters)))
        return F.array_join(F.transform(placed, lambda x: x[letters]), "").alias(letters)

    blocks = rows.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        joined("place", "letter"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *[F.count_if(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    numbers = rows.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("_conv")).agg(
        F.count("turn").alias("_numbers"))
    whole = blocks.groupBy("conv_id").agg(
        joined("block", "letter"), F.min("low").alias("low"), F.max("high").alias("high"),
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("_numbers"), F.lit(0)).cast("long")
    return (whole.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .withColumn("r", _repair.asNondeterministic()("letter"))
            .select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "r.illegal", "r.cost", "r.audit"))


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted turns; a conversation's edits come before its first turn."""
    letters, at, place, last = "", 0, 0, ""
    for batch in batches:
        out = []
        for conv, audit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if audit is not None:
                letters, at, place, last = audit, 0, 0, ""
            else:
                letter, at = letters[at], at + 1
                if letter != "D":
                    last = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
                    out.append((conv, place, last, text))
                    place += 1
            while letters[at:at + 1] == "I":
                last = "assistant" if last[:1] == "u" else "user"
                out.append((conv, place, last, ""))
                at, place = at + 1, place + 1
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repaired(conversations: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns after the edits that ``audits`` found: ``conv_id, place, role, text``.

    The turns of a conversation come in order and in one partition."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(conversations.sparkSession)
    schema = T.StructType([T.StructField("conv_id", conversations.schema["conv_id"].dataType),
                           T.StructField("place", T.LongType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)
    both = _turns(conversations).unionByName(audited.select("conv_id", "audit"), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "head", "digest"]
    return (both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
            .mapInArrow(lambda batches: _edited(batches, arrow), schema))


def _hashed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        out = []
        for this, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if place == 0:
                if digest:
                    out.append((conv, digest.hexdigest()))
                conv, digest = this, hashlib.sha256()
            digest.update((f"{role}:{text}" if place == 0 else f"\n{role}:{text}").encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((conv, digest.hexdigest()), schema)],
                                         schema=schema)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the ``role:text`` lines of conversations as ``repaired`` returns them."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)
    return turns.mapInArrow(lambda batches: _hashed(batches, arrow), schema)


def repair_report(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``audits`` with a digest of each repaired conversation.

    ``known`` may hold the ``conv_id`` of all conversations that ever had turns; those
    without any get a row of zeros with an empty audit."""
    found = stored(audits(conversations), "audits")
    hashes = digests(repaired(conversations, found)).withColumnRenamed("conv_id", "_conv")
    report = found.join(hashes, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    if known is not None:
        ids = known.select(F.col("conv_id").alias("_conv")).distinct()
        report = (ids.join(report, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
                  .drop("conv_id").withColumnRenamed("_conv", "conv_id"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
