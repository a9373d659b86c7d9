"""Remove passages that an earlier document has already, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. All such strings of all documents are compared, in suffix order:

1. Every string belongs to the place with the smallest hash of 24 bytes inside it.
   Equal strings have equal places, so a hash that only one document has rules out all
   strings around it. Only the hashes travel.
2. The stretches of text around shared hashes travel to the bucket of their hash. Equal
   stretches are settled by lookup. Where stretches with the same hash differ, their
   suffixes are sorted. In suffix order, the longest previous factor of a suffix is what
   it shares with the nearest suffix of an earlier document before it or after it. Where
   that factor reaches ``length`` bytes, they go; the first copy has none and stays.

Both steps run on small groups of documents first, and a hash or stretch leaves its
group once at most, however many documents share it. Buckets have a fixed mean size.

Edge cases: a null text is empty; a document with a null id neither loses anything nor
takes from others; repetition inside one document stays; rows that share an id are
taken for copies of one row; extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .rolling import gram_hashes

LENGTH, GRAM = 50, 24
#: Bytes of text whose strings are sorted together, in a task's first pass and on average in a bucket.
BLOCK = 4 << 20
#: Blocks of text whose hashes, or whose stretches, leave a task together. Each such group sends
#: a row to every bucket, so larger groups keep the number of rows down on large corpora.
SENT = 4
LOW32 = np.uint64(0xFFFFFFFF)
#: What travels with a stretch of text to its bucket; each is packed on its own, as it compresses best.
STRETCH = {"owners": np.int64, "keys": np.uint32, "sizes": np.uint32, "counts": np.uint32}


def string_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all strings of ``length`` bytes into runs that share the place
    with the smallest hash: first start, number of starts and hash of each run."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    grams = length - GRAM + 1
    for at in range(0, len(data) - length + 1, BLOCK):
        hashes = gram_hashes(data[at:at + BLOCK + length - 1], GRAM)
        low, width = (hashes & ~LOW32) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * width <= grams:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        rest = grams - width
        place = (np.minimum(low[:len(low) - rest], low[rest:]) & LOW32).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        found.append((first + at, np.diff(np.append(first, len(place))), hashes[place[first]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each place on, in byte order; equal strings tie.
    Ranks of twice the width come from pairs of ranks, starting from eight bytes."""
    ranks, width = np.zeros(len(data) - 7, np.uint64), 8
    for k in range(8):
        ranks = (ranks << np.uint64(8)) | data[k:len(data) - 7 + k]
    while True:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        if width == length:
            return ranks.astype(np.int64)
        step = min(width, length - width)
        ranks, width = (ranks[:-step] << np.uint64(32)) | ranks[step:], width + step


def recurring(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose ``length`` bytes may start at another of them too. Hashes rule
    out most that occur once; none that recurs is left out."""
    bits = len(starts).bit_length() + 1
    slot = gram_hashes(data, length)[starts] >> np.uint64(64 - bits)
    number, last = np.arange(len(starts)), np.empty(1 << bits, np.int64)
    last[slot] = number
    several = np.zeros(1 << bits, bool)
    several[slot[last[slot] != number]] = True
    return starts[several[slot]]


def previous_factors(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Longest previous factors of the pieces of text laid end to end in ``data``: how many
    bytes from each place on, ``length`` at most, also start in a piece of a smaller owner.
    Factors of less than ``length`` bytes are of no use here and count as none.

    Only text whose hashes recur is sorted. Suffixes that share less than ``length`` bytes with both neighbours in suffix order
    are left out before smaller positions are sought. Among the others, a smaller
    position before or after a suffix shows in the running minima from both ends of
    the run that shares ``length`` bytes."""
    ends = np.cumsum(sizes)
    inside = np.ones(len(data), bool)
    for back in range(1, length):
        inside[ends - back] = False
    factors = np.zeros(len(data), np.int32)
    starts = recurring(data, np.flatnonzero(inside), length) if inside.any() else np.empty(0, np.int64)
    if len(starts):
        edges = np.zeros(len(data) + 1, np.int8)
        edges[starts] += 1
        edges[starts + length] -= 1
        wanted = np.cumsum(edges[:-1], dtype=np.int32) > 0
        rank = suffix_ranks(data[wanted], length)[(np.cumsum(wanted) - 1)[starts]]
        order = np.argsort(rank, kind="stable")
        rank = rank[order]
        shared = np.concatenate(([False], rank[1:] == rank[:-1], [False]))
        near = shared[1:] | shared[:-1]
        place, run = starts[order[near]], np.cumsum(~shared[:-1][near])
        names, position = np.unique(owners, return_inverse=True)
        position = np.repeat(position, sizes)[place]
        # Runs are set apart by more than any position, so that the minima start anew in each.
        apart = run * len(names)
        before = np.minimum.accumulate(position - apart) + apart
        after = np.minimum.accumulate((position + apart)[::-1])[::-1] - apart
        factors[place[np.minimum(before, after) < position]] = length
    return factors


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False]))))
    return edges[::2], edges[1::2]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in groups of about ``SENT`` times ``BLOCK`` bytes of text."""
    for batch in batches:
        filled = batch["text"].str.len().cumsum() // (SENT * BLOCK)
        for _, block in batch.groupby(filled.astype("int64"), sort=False):
            yield block


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash in the upper half, its lower bits in the lower half. Buckets hold
    a fixed number of hashes on average, so 32 bits tell them apart equally well at any size."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | hashes & LOW32


def _shared_keys(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """``doc_id, key`` of the runs of strings whose key occurs in several documents."""
    #: What a pair tells its bucket: alone so far, first of several, or settled already.
    alone, several, settled = 0, 1, 2

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            found = [np.unique(_keys(string_runs(np.frombuffer(text.encode(), np.uint8), length)[2], buckets))
                     for text in block["text"]]
            owner, key = np.repeat(block["doc_id"].to_numpy(), [len(k) for k in found]), np.concatenate(found)
            order = np.lexsort((owner, key))
            owner, key = owner[order], key[order]
            same = key[1:] == key[:-1]
            state = np.where(np.append(False, same), settled, np.where(np.append(same, False), several, alone))
            state = state[:len(key)].astype(np.uint8)
            bucket = np.where(state == settled, owner % buckets, (key >> np.uint64(32)).astype(np.int64))
            order = np.lexsort((owner, bucket))
            yield _packed(bucket[order], {
                "keys": (key & LOW32).astype(np.uint32)[order], "owners": owner[order], "states": state[order],
                "homes": np.where(state == settled, key >> np.uint64(32), 0).astype(np.uint32)[order]})

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        kinds = {"keys": np.uint32, "owners": np.int64, "states": np.uint8, "homes": np.uint32}
        key, owner, state, home = (np.frombuffer(b"".join(group[name]), kind) for name, kind in kinds.items())
        done = state == settled
        _, place = np.unique(np.where(done, LOW32 + np.uint64(1), key), return_inverse=True)
        weight = np.bincount(place, np.where(state == several, 2, state == alone))
        keep = done | (weight[place] > 1)
        home = np.where(done, home, group["bucket"].iloc[0]).astype(np.int64)
        return pd.DataFrame({"doc_id": owner[keep], "key": (home << 32 | key)[keep]})

    packed = documents.mapInPandas(pairs, "bucket long, keys binary, owners binary, states binary, homes binary")
    return packed.groupBy("bucket").applyInPandas(shared, "doc_id long, key long")


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per bucket with its part of each column as bytes; ``bucket`` is sorted."""
    names, at = np.unique(bucket, return_index=True)
    parts = list(zip(at.tolist(), [*at[1:].tolist(), len(bucket)]))
    return pd.DataFrame({"bucket": names} | {
        name: [values[a:b].tobytes() for a, b in parts] for name, values in columns.items()})


def merged(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pd.DataFrame:
    """``doc_id, start, stop`` with overlapping and touching spans of a document joined."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    # Documents one behind the other on a single line, so that one running maximum serves all.
    shift = np.cumsum(np.append(0, np.diff(owner) != 0)[:len(owner)]) * (int(stop.max(initial=0)) + 1)
    reach = np.maximum.accumulate(stop + shift)
    head = np.append(True, (start + shift)[1:] > reach[:-1])[:len(owner)]
    last = np.append(np.flatnonzero(head)[1:] - 1, len(owner) - 1)[:head.sum()]
    return pd.DataFrame({"doc_id": owner[head], "start": start[head], "stop": (reach - shift)[last]})


def _settle(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split stretches (``doc_id, starts, key, text``) into spans that are settled because an
    earlier document has the same stretch, and one row for each different stretch."""
    first = rows.groupby("text", sort=False)["doc_id"].transform("min")
    late = rows[rows["doc_id"] > first]
    return _spans(late["doc_id"], late["starts"], np.zeros(len(late), np.int64), late["text"].str.len()), \
        rows[rows["doc_id"] == first].drop_duplicates("text")


def _spans(owners: pd.Series, starts: pd.Series, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans from ``begin`` to ``end`` after every place where the stretches start."""
    places = [np.frombuffer(x, np.int32) for x in starts]
    counts = [len(x) for x in places]
    place = np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)
    return merged(np.repeat(owners.to_numpy(np.int64), counts), place + np.repeat(np.asarray(begin), counts),
                  place + np.repeat(np.asarray(end), counts))


def _repeated_spans(candidates: DataFrame, length: int, buckets: int) -> DataFrame:
    """``doc_id, start, stop`` of byte ranges that an earlier document has too.
    ``candidates`` has ``doc_id, text`` and the array ``keys`` of shared runs."""

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            rows = []
            for doc_id, text, wanted in zip(block["doc_id"], block["text"], block["keys"]):
                data = text.encode()
                first, count, found = string_runs(np.frombuffer(data, np.uint8), length)
                key = _keys(found, buckets).view(np.int64)
                keep = np.isin(key, wanted)
                places: dict[bytes, list[int]] = {}
                keys = {}
                for at, n, k in zip(first[keep].tolist(), count[keep].tolist(), key[keep].tolist()):
                    part = data[at:at + n + length - 1]
                    places.setdefault(part, []).append(at)
                    keys[part] = k
                rows += [(doc_id, np.array(at, np.int32).tobytes(), keys[part], part) for part, at in places.items()]
            done, rest = _settle(pd.DataFrame(rows, columns=["doc_id", "starts", "key", "text"]))
            if len(done):
                done = done.sort_values("doc_id", key=lambda x: x % buckets, kind="stable")
                yield _packed((done["doc_id"] % buckets).to_numpy(), {"spans": done.to_numpy(np.int64)})
            if len(rest):
                rest = rest.sort_values("key", kind="stable")
                values = [rest["doc_id"], rest["key"] & 0xFFFFFFFF, rest["text"].str.len(), rest["starts"].str.len() // 4]
                packed = _packed((rest["key"] // (1 << 32)).to_numpy(np.int64), {
                    name: v.to_numpy(np.int64).astype(kind) for (name, kind), v in zip(STRETCH.items(), values)})
                ends = np.cumsum(packed["keys"].str.len() // 4).tolist()
                parts = list(zip([0, *ends], ends))
                yield packed.assign(texts=[zlib.compress(b"".join(rest["text"].iloc[a:b]), 1) for a, b in parts],
                                    starts=[b"".join(rest["starts"].iloc[a:b]) for a, b in parts])

    columns = ["bucket", "spans", "texts", "starts", *STRETCH]

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in stretches(batches):
            yield rows.reindex(columns=columns).astype(object).where(lambda x: x.notna(), None).astype({"bucket": np.int64})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        known = np.frombuffer(b"".join(group["spans"].dropna()), np.int64).reshape(-1, 3)
        packed = group[group["spans"].isna()]
        owner, key, size, count = (np.frombuffer(b"".join(packed[n]), kind) for n, kind in STRETCH.items())
        texts, starts = b"".join(map(zlib.decompress, packed["texts"])), b"".join(packed["starts"])
        cut = lambda data, sizes: [data[b - n:b] for b, n in zip(np.cumsum(sizes, dtype=np.int64).tolist(), sizes.tolist())]
        done, rest = _settle(pd.DataFrame({"doc_id": owner, "key": key.astype(np.int64), "text": cut(texts, size),
                                           "starts": cut(starts, 4 * count)}))
        spans = [pd.DataFrame(known, columns=["doc_id", "start", "stop"]), done]
        rest = rest[rest.duplicated("key", keep=False)].sort_values("key", kind="stable")
        size = rest["text"].str.len().to_numpy(np.int64)
        part = np.cumsum(size) // BLOCK
        part = rest.assign(part=part).groupby("key")["part"].transform("min").to_numpy()
        for _, some in rest.groupby(part):
            size = some["text"].str.len().to_numpy(np.int64)
            text = np.frombuffer(b"".join(some["text"]), np.uint8)
            a, b = _runs(previous_factors(text, size, some["doc_id"].to_numpy(), length) == length)
            begins = np.cumsum(size) - size
            piece = np.searchsorted(begins, a, side="right") - 1
            found = some.iloc[piece]
            spans.append(_spans(found["doc_id"], found["starts"], a - begins[piece], b - begins[piece] + length - 1))
        spans = pd.concat(spans)
        return merged(*(spans[c].to_numpy(np.int64) for c in ("doc_id", "start", "stop")))

    sent = candidates.mapInPandas(
        complete, "bucket long, " + ", ".join(f"{name} binary" for name in columns[1:]))
    return sent.groupBy("bucket").applyInPandas(compare, "doc_id long, start long, stop long")


def kept_ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[int, int, list[dict]]:
    """Bytes and maximal runs covered by the spans, and the ranges between them."""
    order = np.argsort(starts, kind="stable")
    starts, reach = np.asarray(starts)[order], np.maximum.accumulate(np.asarray(stops)[order])
    head = np.concatenate(([True], starts[1:] > reach[:-1]))
    a, b = starts[head], reach[np.append(np.flatnonzero(head)[1:] - 1, len(reach) - 1)]
    kept = [{"at": int(x), "size": int(y - x)} for x, y in zip([0, *b], [*a, np.iinfo(np.int32).max]) if y > x]
    return int((b - a).sum()), len(a), kept


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``repeated_in, n_removed, n_spans`` and the byte ranges to keep, of documents that lose any.
    ``documents`` has ``doc_id, text`` without nulls."""
    ship_package(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BLOCK
    shared = (_shared_keys(documents, length, buckets).groupBy("doc_id")
              .agg(F.collect_list("key").alias("keys")))
    spans = _repeated_spans(documents.join(shared, "doc_id").select("doc_id", "text", "keys"), length, buckets)

    @F.pandas_udf("n_removed long, n_spans long, ranges array<struct<at: int, size: int>>")
    def ranges(starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kept_ranges(a, b) for a, b in zip(starts, stops)],
                            columns=["n_removed", "n_spans", "ranges"])

    removed = (spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("s"))
               .select(F.col("doc_id").alias("repeated_in"), ranges("s.start", "s.stop").alias("r")))
    return removed.select("repeated_in", "r.*")


def _kept() -> F.Column:
    data = F.coalesce("text", F.lit("")).cast("binary")
    rest = F.aggregate("ranges", F.lit(b""), lambda done, r: F.concat(done, F.substring(data, r["at"] + 1, r["size"])))
    return F.when(F.col("ranges").isNull(), data).otherwise(rest)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the remaining bytes, per document.

    The texts are dealt out by id once, for the search and for the final cut."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named, none = rows.where("doc_id is not null"), F.lit(0).cast("long")
    removed = repeated_ranges(named, length)
    cut = named.join(removed, F.col("doc_id") == F.col("repeated_in"), "left")
    nameless = rows.where("doc_id is null")
    return cut.unionByName(nameless, allowMissingColumns=True).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        _kept().alias("kept"))


def drop_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of their texts. A character that a cut
    splits goes as a whole; ``n_chars``, if present, is counted anew."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    removed = stored(repeated_ranges(texts, length), "removed")

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode("utf-8", "ignore"))

    cut = documents.select(F.struct("*").alias("row"), "text").join(
        removed, F.col("row.doc_id") == F.col("repeated_in"), "left")
    kept = F.when(F.col("ranges").isNull(), F.col("text")).otherwise(decoded(F.when(
        F.col("ranges").isNull(), F.lit(b"")).otherwise(_kept())))
    rows = cut.withColumn("text", kept)
    columns = {c: F.col("row").getField(c) for c in documents.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("ranges").isNull(), columns["n_chars"]).otherwise(
            F.length("text")).cast(documents.schema["n_chars"].dataType)
    return rows.select(*[value.alias(name) for name, value in columns.items()])
