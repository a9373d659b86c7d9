"""SimHash near-duplicates by exact comparison of all fingerprints in tiles.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form groups. Equal fingerprints are
compared once. Fingerprints are tiled by the number of set bits in their upper
and lower half: the sum of both differences is a lower bound of the distance, so
tile pairs further apart than the radius are never formed. Inside a pair the same
bound on 16-bit quarters selects the rows that numpy then compares with exclusive
or and bit counts. A pair of tiles gives at most one link per fingerprint (a
spanning forest), never all pairs of a dense group.

Edge cases: a null, empty or blank text has fingerprint zero and is linked like
any other; a text of fewer words than a shingle is one shingle; rows with a null
id get a fingerprint but belong to no group; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ship_package, stored

SEED = 42
#: Hashes whose bits are counted at once, and cells of one comparison: both only bound memory.
BLOCK = 1 << 16
CELLS = 1 << 22
#: Distinct fingerprints, in each slice of a tile's rows, when a corpus grows beyond one slice.
SLICE = 1 << 23


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of the word shingles of ``text``, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    lasts = ends[shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, lasts)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    ship_package(documents.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return documents.select("doc_id", prints("text").alias("fingerprint"))


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest index that each of ``size`` nodes reaches over the links ``a - b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _quarters(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def tile_links(home: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two arrays of fingerprints (unsigned): index pairs into
    ``home`` followed by ``other`` that connect all rows within ``radius``."""
    both, n = np.concatenate([home, other]), len(home)
    cells, of_home = np.unique(_quarters(home), axis=0, return_inverse=True)
    near, of_other = np.unique(_quarters(other), axis=0, return_inverse=True)
    home_order, other_order = np.argsort(of_home.ravel(), kind="stable"), np.argsort(of_other.ravel(), kind="stable")
    home_at = np.searchsorted(of_home.ravel()[home_order], np.arange(len(cells) + 1))
    other_at = np.searchsorted(of_other.ravel()[other_order], np.arange(len(near) + 1))
    links = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for k, cell in enumerate(cells):
        close = np.flatnonzero(np.abs(near - cell).sum(axis=1) <= radius)
        if not len(close):
            continue
        mine = home_order[home_at[k]:home_at[k + 1]]
        theirs = np.concatenate([other_order[other_at[c]:other_at[c + 1]] for c in close])
        step = max(1, CELLS // len(theirs))
        for at in range(0, len(mine), step):
            some = mine[at:at + step]
            i, j = np.nonzero(np.bitwise_count(home[some][:, None] ^ other[theirs]) <= radius)
            if len(i) > len(some) + len(theirs):
                label = forest(i, j + len(some), len(some) + len(theirs))
                i = np.flatnonzero(label != np.arange(len(label)))
                where = np.concatenate([some, theirs + n])
                links.append((where[label[i]], where[i]))
            else:
                links.append((some[i], theirs[j] + n))
    a, b = (np.concatenate(x) for x in zip(*links))
    label = forest(a, b, len(both))
    joined = np.flatnonzero(label != np.arange(len(label)))
    return label[joined], joined


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect the fingerprints within ``radius`` bits of each
    other; ``prints`` has distinct values in ``fingerprint``."""
    slices = 1 + prints.count() // SLICE
    half = lambda bits: F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(bits))).cast("int")
    rows = prints.select("fingerprint", half(0xFFFFFFFF).alias("low"), half(-(1 << 32)).alias("high"),
                         F.pmod(F.xxhash64("fingerprint"), F.lit(slices)).cast("int").alias("part"))
    each = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    steps = [(x, y) for x in range(radius + 1) for y in range(-radius, radius + 1)
             if x + abs(y) <= radius and (x, y) >= (0, 0)]
    offsets = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps]))
    home = rows.select("low", "high", F.col("part").alias("row"), each.alias("column"),
                       F.lit(True).alias("home"), "fingerprint")
    other = rows.withColumn("step", offsets).select(
        (F.col("low") + F.col("step.x")).alias("low"), (F.col("high") + F.col("step.y")).alias("high"),
        each.alias("row"), F.col("part").alias("column"), F.lit(False).alias("home"), "fingerprint")
    ship_package(prints.sparkSession)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        values, is_home = tile["fingerprint"].to_numpy().view(np.uint64), tile["home"].to_numpy(bool)
        mine, theirs = values[is_home], values[~is_home]
        a, b = tile_links(mine, theirs, radius)
        both = np.concatenate([mine, theirs]).view(np.int64)
        return pd.DataFrame({"a": both[a], "b": both[b]})

    return (home.unionByName(other).groupBy("low", "high", "row", "column")
            .applyInPandas(compare, "a long, b long").where("a != b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``radius`` differing bits."""
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    owners = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("owner"))
    owners = stored(owners, "owners")
    links = fingerprint_links(owners.select("fingerprint"), radius)
    named = (links.join(owners.toDF("a", "owner_a"), "a").join(owners.toDF("b", "owner_b"), "b"))
    groups = connected_components(named, "owner_a", "owner_b")
    component = (owners.join(groups, owners.owner == groups.node, "left")
                 .select("fingerprint", F.coalesce("component", "owner").alias("component_id")))
    return (prints.join(component, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id.
    Rows with a null id stay; of rows that share an id, all stay or go."""
    found = near_duplicates(documents, shingle, radius)
    later = found.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti")
