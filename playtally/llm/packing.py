"""Packing of tokenized documents into training sequences of a fixed length.

Each task reads its documents once and keeps a fixed number of open windows. Whole
sequences are cut off a long document first. What remains goes into the window that it
fills best; where it fits nowhere, the fullest window takes as much of it as it can hold
and is written, so every window that leaves is full. At its end a task joins its open
windows to full ones and leaves less than one sequence. These leftovers are laid end to
end across all tasks and cut again; the very last tokens make sequences whose lengths are
powers of two, so nothing is padded.

Edge cases: a null or empty text consists of the separator alone; rows that share an id
are packed one by one; a very long text is cut into many pieces; an empty table gives no
pieces. Extra columns are ignored.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package, stored
from .bpe import shared_codec

ID_BYTES = 4


class Piece(NamedTuple):
    """Consecutive ids of a document, from its token ``start`` on."""
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def tokens(self) -> int:
        return len(self.ids) // ID_BYTES

    def split(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:tokens * ID_BYTES]),
                self._replace(start=self.start + tokens, ids=self.ids[tokens * ID_BYTES:]))


class Packer:
    """Packs the pieces of one task; ``full`` gathers the windows that are ready."""

    def __init__(self, size: int, open_windows: int):
        self.size, self.open_windows = size, open_windows
        self.free: list[tuple[int, int]] = []  # room and number of each open window, sorted
        self.windows: dict[int, list[Piece]] = {}
        self.opened = 0
        self.full: list[list[Piece]] = []

    def _put(self, place: int, piece: Piece) -> None:
        room, number = self.free.pop(place)
        self.windows[number].append(piece)
        if room > piece.tokens:
            insort(self.free, (room - piece.tokens, number))
        else:
            self.full.append(self.windows.pop(number))

    def add(self, piece: Piece) -> None:
        while piece.tokens >= self.size:
            whole, piece = piece.split(self.size)
            self.full.append([whole])
        while piece.tokens:
            best = bisect_left(self.free, (piece.tokens, -1))
            if best == len(self.free) < self.open_windows:
                self.free.append((self.size, self.opened))
                self.windows[self.opened] = []
                self.opened += 1
            elif best == len(self.free):
                first, piece = piece.split(self.free[0][0])
                self._put(0, first)
                continue
            self._put(best, piece)
            break

    def close(self) -> list[Piece]:
        """Join the open windows, fullest first, and return what fills no sequence."""
        last, room = [], self.size
        for _, number in self.free:
            for piece in self.windows[number]:
                if piece.tokens >= room:
                    first, piece = piece.split(room)
                    self.full.append([*last, first])
                    last, room = [], self.size
                if piece.tokens:
                    last.append(piece)
                    room -= piece.tokens
        return last


def _slots(size: int, total, start, end):
    """Sequences (``low`` to ``high``) that tokens ``start`` to ``end`` of ``total`` touch:
    whole ones, and powers of two in what remains after the last whole one."""
    slot = lambda low, length: F.struct(low.cast("long").alias("low"), (low + length).cast("long").alias("high"))
    whole = F.transform(F.sequence(F.floor(start / size), F.floor((end - 1) / size)), lambda s: slot(s * size, F.lit(size)))
    powers = [F.lit(1 << k) for k in range((size - 1).bit_length())]
    rest = F.array(*[slot(total - total % (p * 2), p) for p in powers])
    present = F.filter(F.zip_with(rest, F.array(*powers), lambda s, p: F.when((total % size).bitwiseAND(p) > 0, s)),
                       lambda s: s.isNotNull() & (s["low"] < end) & (s["high"] > start))
    return F.concat(F.filter(whole, lambda s: s["high"] <= total), present)


def pack(documents: DataFrame, size: int = 1024, open_windows: int = 64, separator: int = 0,
         tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit integers; each document ends with the id
    ``separator``, which ``doc_tokens`` includes. ``size`` must be a power of two.
    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        shared = spark.sparkContext.broadcast(file.read())
    ship_package(spark)
    schema = (T.StructType().add("doc_id", documents.schema["doc_id"].dataType).add("start", "long")
              .add("ids", "binary").add("doc_tokens", "long").add("window", "long").add("offset", "long"))
    arrow = to_arrow_schema(schema)
    end = np.array([separator], "<u4").tobytes()

    def placed(windows: list[list[Piece]], first: int | None) -> pa.RecordBatch:
        rows = []
        for i, window in enumerate(windows):
            offset = 0
            for piece in window:
                rows.append((*piece, None if first is None else first + i, offset))
                offset += piece.tokens
        columns = zip(*rows) if rows else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, packer, written = shared_codec(shared.value), Packer(size, open_windows), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = codec.ids(text.as_py()) + end
                packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES))
                if len(packer.full) >= open_windows:
                    yield placed(packer.full, written)
                    written += len(packer.full)
                    packer.full = []
        left = packer.close()
        yield placed(packer.full, written)
        yield placed([left], None)

    pieces = stored(documents.select("doc_id", "text").mapInArrow(packed, schema)
                    .withColumn("task", F.spark_partition_id().cast("long")), "packed")
    ready = pieces.where("window is not null").select(
        *schema.names[:4], (F.shiftleft(F.col("task") + 1, 33) + F.col("window")).alias("sequence_id"), "offset")
    return ready.unionByName(_merged(pieces.where("window is null"), size))


def _merged(left: DataFrame, size: int) -> DataFrame:
    """The leftovers of all tasks, end to end, cut into sequences again.

    There is one total per task; only these are added up in one place."""
    tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    tasks = left.groupBy("task").agg(F.sum(tokens).alias("n"))
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    bases = tasks.select(F.col("task").alias("_task"), before.alias("_base"), F.sum("n").over(Window.partitionBy()).alias("total"))
    start = F.col("_base") + F.col("offset")
    laid = left.join(F.broadcast(bases), F.col("task") == F.col("_task")).select(
        "doc_id", "start", "ids", "doc_tokens", "total", start.alias("low"), (start + tokens).alias("high"))
    cut = laid.withColumn("slot", F.explode(_slots(size, F.col("total"), F.col("low"), F.col("high"))))
    first = F.greatest("low", "slot.low")
    skipped, kept = first - F.col("low"), F.least("high", "slot.high") - first
    ids = F.substring("ids", (skipped * ID_BYTES + 1).cast("int"), (kept * ID_BYTES).cast("int"))
    return cut.select("doc_id", (F.col("start") + skipped).alias("start"), ids.alias("ids"), "doc_tokens",
                      F.col("slot.low").alias("sequence_id"), (first - F.col("slot.low")).alias("offset"))
