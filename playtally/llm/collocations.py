"""Phrases whose words keep company more often than their parts would suggest.

Counting all short phrases would need a count for nearly every place of the corpus.
Instead the suffixes of the texts, cut off after a few words, are split by what they
begin with, and only beginnings that can matter are followed further:

1. One pass counts words, and pairs of neighbouring words by hash. The hashes are dealt
   to groups that each fit into a task's memory. A pair that is rare begins no phrase
   worth counting. Frequent hashes go into a bit table of fixed size; a chance hit there
   costs time but never changes a result. A second pass does the same for three words,
   wherever both pairs are frequent.
2. A third pass writes the suffixes that begin with frequent pairs, each as long as its
   beginnings stay frequent. They are sorted, and dealt to tasks by ranges of equal size,
   so that a very common beginning is continued by further words until its parts fit.
3. Each range is one subtree: going through its sorted leaves, a phrase has been counted
   when the leaves below it end. Only phrases at the edges of a range lie in two
   subtrees, and their counts are added up.

Words are lower-cased (A-Z only) and end at spaces and tabs; phrases also end at
``. , ; : ! ?`` and line ends. Each language is counted by itself.

Edge cases: a null text is empty, a null language is ``und``; rows that share an id all
count; very long texts are read whole; an empty table gives an empty result. Extra
columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, stored

MAX_WORDS = 4
#: Upper case to lower case, and everything that ends a phrase to a full stop.
READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
STOP = b"."
#: Bytes of text read at a time, hashes and counts gathered before they are written, words remembered.
PORTION, GATHERED, COUNTED, REMEMBERED = 1 << 20, 1 << 21, 1 << 18, 1 << 19
#: Bytes of text whose hashes one group counts, and size of a table of frequent phrases in bits.
GROUP_BYTES, TABLE_BITS = 1 << 26, 1 << 26
_MIX = np.uint64(0x9E3779B97F4A7C15)

SCANNED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64()),
                     ("bucket", pa.int64()), ("hashes", pa.binary()), ("times", pa.binary())])
LEAVES = pa.schema([("lang", pa.string()), ("leaf", pa.string()), ("n", pa.int64())])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class _Hashes(dict):
    """64-bit hashes of words; 0 stands for the end of a phrase."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = 0 if word == STOP else xxhash.xxh3_64_intdigest(word) | 1
        return value


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of successive texts, with ``STOP`` wherever a phrase ends."""
    for batch in batches:
        waiting, sizes = {}, Counter()
        for i, (lang, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
            lang, text = lang.as_py(), text.as_py().encode()
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            for full in list(waiting) if i == len(batch) else [lang] if sizes[lang] >= PORTION else []:
                words = STOP.join(waiting.pop(full)).translate(READ).replace(STOP, b" . ")
                yield full, words.replace(b"\t", b" ").split()
                sizes[full] = 0


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Rows with the given columns, null in all others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


class _Table(NamedTuple):
    """Bits of the hashes of frequent phrases, by group."""
    bits: np.ndarray
    groups: int
    slots: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        group, slot = (hashes >> np.uint64(32)) % np.uint64(self.groups), (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(self.slots)
        place = group * np.uint64(self.slots) + slot
        bit = self.bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1
        return (hashes > 0) & (bit > 0)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word, 0 where either part is 0."""
    both = (left ^ (left >> np.uint64(31))) * _MIX + right
    both ^= both >> np.uint64(29)
    both *= _MIX
    both ^= both >> np.uint64(32)
    return np.where((left > 0) & (right > 0), both | np.uint64(1), np.uint64(0))


def _followed(lang: str, words: list[bytes], known: _Hashes, tables: list[_Table]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the phrases at each place that are one word longer than the longest ``tables``
    know, 0 where a beginning is rare, and for each table where its phrases are frequent."""
    if len(known) > REMEMBERED:
        known.clear()
    words_alone = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    first = words_alone ^ np.uint64(xxhash.xxh3_64_intdigest(lang) & ~1)
    hashes, frequent = _joined(np.where(words_alone > 0, first, np.uint64(0))[:-1], words_alone[1:]), []
    for taken, table in enumerate(tables, 2):
        frequent.append(table.holds(hashes))
        kept = np.where(frequent[-1][:-1] & frequent[-1][1:], hashes[:-1], np.uint64(0))
        hashes = _joined(kept, words_alone[taken:])
    return hashes, frequent


def _tables(shared: list) -> list[_Table]:
    return [_Table(np.frombuffer(bits.value, np.uint8), groups, slots) for bits, groups, slots in shared]


def _scanner(groups: int, least: int, shared: list):
    """Rows of hashes with counts, one per group, and on the first pass rows of words with counts."""
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        keep = hashes > 0
        hashes, counts = hashes[keep], np.minimum(counts[keep], min(least, 255)).astype(np.uint8)
        group = (hashes >> np.uint64(32)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        hashes, counts, group = hashes[order].astype(np.uint32), counts[order], group[order]
        found, starts = np.unique(group, return_index=True)
        ends = [*starts[1:], len(group)]
        return _batch(SCANNED, bucket=found.astype(np.int64),
                      hashes=[hashes[a:b].tobytes() for a, b in zip(starts, ends)],
                      times=[counts[a:b].tobytes() for a, b in zip(starts, ends)])

    def counted(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(STOP, None)
            yield _batch(SCANNED, lang=[lang] * len(found), word=[w.decode() for w in found], n=list(found.values()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, known, gathered, waiting, counts = _tables(shared), _Hashes(), [], 0, {}
        for lang, words in _portions(batches):
            if not tables:
                counts.setdefault(lang, Counter()).update(words)
                if sum(map(len, counts.values())) > COUNTED:
                    yield from counted(counts)
                    counts = {}
            if len(words) > len(tables) + 1:
                hashes = _followed(lang, words, known, tables)[0]
                gathered.append(hashes[hashes > 0])
                waiting += len(gathered[-1])
            if waiting > GATHERED:
                yield packed(gathered)
                gathered, waiting = [], 0
        if gathered:
            yield packed(gathered)
        yield from counted(counts)
    return scan


def _marker(slots: int, least: int):
    """Bits of the table of frequent phrases that belong to one group."""
    def mark(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(parts["hashes"]), np.uint32)
        times = np.frombuffer(b"".join(parts["times"]), np.uint8)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        totals = np.add.reduceat(times[order].astype(np.int64), starts)
        bits = np.zeros(slots, np.uint8)
        bits[hashes[starts[totals >= min(least, 255)]] % slots] = 1
        return pd.DataFrame({"bucket": [key[0]], "bits": [np.packbits(bits).tobytes()]})
    return mark


def _leaf(words: tuple[bytes, ...]) -> str:
    """A phrase whose text sorts like its list of words, whatever characters they hold."""
    return b" ".join(words).replace(b"\0", b"\0\1").replace(b" ", b"\0\0").decode()


def _follower(shared: list):
    """Suffixes of two to four words as far as their beginnings are frequent, with counts."""
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield _batch(LEAVES, lang=[lang] * len(found), leaf=[_leaf(p) for p in found],
                         n=list(found.values()))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, known, counts = _tables(shared), _Hashes(), {}
        for lang, words in _portions(batches):
            if len(words) < MAX_WORDS:
                words += [STOP] * MAX_WORDS
            pairs, triples = _followed(lang, words, known, tables)[1]
            length = np.where(pairs, 2, 0)
            length[:-1][triples] = 3
            length[:-2][triples[:-1] & triples[1:]] = 4
            found = counts.setdefault(lang, Counter())
            for taken in range(2, MAX_WORDS + 1):
                found.update(tuple(words[i:i + taken]) for i in np.flatnonzero(length == taken).tolist())
            if sum(map(len, counts.values())) > COUNTED:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)
    return follow


def _subtrees(least: int):
    """Counts of all phrases that begin sorted leaves, from the totals of the leaves below them.

    The first and last phrases of a task may go on in its neighbours, so they are always
    returned; all others only with ``least`` occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[list] = []  # phrase, count and whether the task began with it, by number of words
        begun = False
        for batch in batches:
            out = []
            for lang, leaf, n in zip(*[column.to_pylist() for column in batch.columns]):
                words = leaf.split("\0\0")
                node = [(lang, *words[:k]) for k in range(2, len(words) + 1)]
                same = 0
                while same < min(len(path), len(node)) and path[same][0] == node[same]:
                    same += 1
                out += [p for p in path[same:] if p[1] >= least or p[2]]
                path[same:] = [[phrase, 0, not begun] for phrase in node[same:]]
                for step in path:
                    step[1] += n
                begun = True
            yield _phrases(out)
        yield _phrases(path)
    return count


def _phrases(nodes: list[list]) -> pa.RecordBatch:
    return _batch(PHRASES, lang=[p[0] for p, *_ in nodes], phrase=[" ".join(p[1:]).replace("\0\1", "\0") for p, *_ in nodes],
                  n=[n for _, n, _ in nodes])


def phrase_counts(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All words (``lang, word, n``), and the phrases of two to four words that occur
    ``least`` times or more (``lang, phrase, n``)."""
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    slots = max(TABLE_BITS // groups // 8, 1) * 8
    shared, words = [], None
    for _ in range(2):
        scanned = stored(texts.mapInArrow(_scanner(groups, least, shared), "lang string, word string, n long, bucket long, "
                                                                           "hashes binary, times binary"), "scanned")
        if words is None:
            words = scanned.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("n"))
        marked = (scanned.where("bucket is not null").select("bucket", "hashes", "times").groupBy("bucket")
                  .applyInPandas(_marker(slots, least), "bucket long, bits binary"))
        table = np.zeros((groups, slots // 8), np.uint8)
        for row in marked.toLocalIterator():
            table[row.bucket] = np.frombuffer(row.bits, np.uint8)
        shared = [*shared, (spark.sparkContext.broadcast(table.tobytes()), groups, slots)]
    leaves = stored(texts.mapInArrow(_follower(shared), "lang string, leaf string, n long"), "suffixes")
    counted = (leaves.repartitionByRange("lang", "leaf").sortWithinPartitions("lang", "leaf")
               .mapInArrow(_subtrees(least), "lang string, phrase string, n long"))
    return words, counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(first: int, words: int):
    return F.array_join(F.slice("words", first, words), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The first ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times, the two parts of its weakest cut ``l`` and ``r`` times, and
    its score is ``2,000,000 a / (l + r)`` rounded down. A phrase that mostly occurs inside
    one longer phrase (``covered_percent`` of its occurrences) is left out."""
    words, phrases = phrase_counts(documents, least)
    words = stored(words, "words")
    found = stored(phrases, "phrases").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    parts = (words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), "n")
             .unionByName(found.select("lang", F.col("phrase").alias("part"), "n")))
    cuts = F.explode(F.array_compact(F.array(*[
        F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), _part(1, k).alias("left"),
                                           F.array_join(F.slice("words", F.lit(k + 1), F.col("size") - k), " ").alias("right")))
        for k in range(1, MAX_WORDS)])))
    cut = found.select("lang", "phrase", F.col("n").alias("a"), cuts.alias("c")).select("lang", "phrase", "a", "c.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("part").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    weakest = (cut.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("w")).select("lang", "phrase", "a", "w.*"))
    inner = F.explode(F.array_compact(F.array(*[
        F.when(F.col("size") >= max(first + length - 1, length + 1), _part(first, length))
        for length in range(2, MAX_WORDS) for first in range(1, MAX_WORDS - length + 2)])))
    longer = (found.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    wide = lambda c: F.col(c).cast("decimal(20)")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (wide("inside") * 100 < wide("a") * covered_percent))
    # The best of each of many shares are found first, so no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    first = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
