"""Write pages as WARC archives and read archives of any size back.

Pages with equal payloads of at least ``MIN_REVISIT`` bytes are stored once: the one
with the smallest id as ``response``, the others as ``revisit`` records that refer to it.

Reading splits files at the magic bytes that start a record, within a file as well. The
bytes may also stand inside a payload, so every piece is only a candidate: it names the
place where its successor must start. Runs of pieces that each end where they should are
one step of the chain. Pointer jumping from the start of each file, which doubles its
stride every round, keeps what the chain reaches; the other pieces are put back into the
payload that they were cut from.

Edge cases: a null page is an empty payload; a null id or URL is written empty and read
back as null; control characters in URLs are escaped; archives without records give an
empty table; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import running_aggregate
from ..session import stored

MAGIC, BREAK = "WARC/{}\r\n", "\r\n\r\n"
VERSION = "1.1"
MIN_REVISIT = 100


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                  compression: str = "gzip") -> None:
    """Write one record per row of ``page_id, url, html`` to WARC files in ``path``."""
    payload = F.coalesce("html", F.lit(""))
    digest, size = F.sha2(payload, 256), F.octet_length(payload)
    copies = (pages.select("page_id", digest.alias("_digest"), size.alias("_size"))
              .where(F.col("_size") >= MIN_REVISIT).groupBy("_digest")
              .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    rows = (pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"), size.alias("size"))
            .join(stored(copies, "copies"), F.col("digest") == F.col("_digest"), "left"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    again = F.coalesce(F.col("_first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(BREAK))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]+", "%20")
    record = F.concat(
        F.lit(MAGIC.format(VERSION) + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: "), name(F.col("_first")))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit(BREAK), F.col("block"))
    rows.withColumn("block", block).select(record.alias("value")).write.text(path, compression=compression, lineSep=BREAK)


def _field(name: str, text: str = "head") -> Column:
    """A header field's value; null if it is missing or empty."""
    return F.nullif(F.regexp_extract(text, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def chained(candidates: DataFrame) -> DataFrame:
    """``file, place`` of the candidates on the chain that starts at each file's first.

    ``candidates`` has ``file, place, next``. Every round adds what the places reached so
    far point at, then doubles the stride of the pointers."""
    start = candidates.groupBy("file").agg(F.min("place").alias("place"))
    reached, jumps, before = start, candidates.select("file", "place", "next"), 0
    while True:
        reached = stored(reached, "reached")
        now = reached.count()
        if now == before:
            return reached
        before = now
        reached = (reached.join(jumps, ["file", "place"]).select("file", F.col("next").alias("place"))
                   .join(candidates.select("file", "place"), ["file", "place"], "left_semi")
                   .unionByName(reached).distinct())
        onward = jumps.select("file", F.col("place").alias("next"), F.col("next").alias("_next"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "place", F.col("_next").alias("next")), "jumps")


def _next_jumps(jumps: DataFrame) -> DataFrame:
    """``file, place, next`` with ``next`` moved on to the first jump at or after it; null if none is left.

    Scans each file backwards, so that the last jump seen is the nearest one ahead."""
    none = F.lit(None).cast("long")
    events = (jumps.select("file", (-F.col("place")).alias("at"), (-F.col("place")).alias("stop"), none.alias("place"))
              .unionByName(jumps.select("file", (-F.col("next")).alias("at"), none.alias("stop"), "place")))
    ahead = running_aggregate(events, ["file"], ["at", "place"], F.shiftright("at", 28), F.col("stop"), "_ahead", how="max")
    return stored(ahead.where("place is not null").select("file", "place", (-F.col("_ahead")).alias("next")), "next-jumps")


def read_archive(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """All records of the WARC files in ``path``: ``file, record_type,
    record_id, url, refers_to, digest, payload_bytes`` and ``payload`` (null for a revisit).

    All records are of one ``version`` of the format; files of another one are an error."""
    magic = MAGIC.format(version)
    pieces = spark.read.text(path, lineSep=magic).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), "value",
        (F.octet_length("value") + len(magic)).cast("long").alias("bytes"),
        F.substring_index("value", BREAK, 1).alias("head"))
    step = F.octet_length("head") + 2 * len(BREAK) + len(magic) + F.try_to_number(
        _field("Content-Length"), F.lit("9" * 18)).cast("long")
    # A record without a length goes on to the next start, so that it costs no other one.
    pieces = stored(pieces.withColumn("step", F.coalesce(step, "bytes")).drop("head"), "pieces")
    placed = running_aggregate(pieces.select("file", "block", "seq", "bytes", "step"), ["file"], ["seq"],
                               F.col("block"), F.col("bytes"), "end").drop("_bucket")
    placed = stored(placed.withColumn("place", F.col("end") - F.col("bytes")), "places")
    other = placed.where(F.col("place") == 0).where(F.col("bytes") > len(magic)).select("file").first()
    if other:
        raise ValueError(f"{other.file} does not start with a record of WARC/{version}")
    # A piece as long as its own header says ends where the next one starts. Only the others,
    # where the chain jumps over false starts, are nodes of the graph that the pointers cross.
    jumps = placed.where("place > 0 and not (step <=> bytes)").select("file", "place", (F.col("place") + F.col("step")).alias("next"))
    landings = placed.select("file", F.col("place").alias("next"), F.lit(True).alias("_found"))
    jumps = stored(jumps.join(landings, ["file", "next"], "left").select(
        "file", "place", F.when(F.col("_found"), F.col("next")).alias("next")), "long-records")
    real = chained(_next_jumps(jumps)).join(jumps, ["file", "place"]).select(
        "file", "place", F.struct("place", F.coalesce("next", F.lit(1 << 62)).alias("next")).alias("span"))
    real = stored(real, "real")
    # Pieces inside the span of such a record belong to its payload; most files have none.
    spanned = placed.join(real.select("file").distinct(), "file", "left_semi").join(real, ["file", "place"], "left")
    owned = running_aggregate(spanned, ["file"], ["seq"], F.col("block"), F.col("span"), "owner", how="max")
    partial = stored(owned.where("place < owner.next").select("seq", F.col("owner.place").alias("record")).unionByName(
        placed.where("place = 0").select("seq", F.lit(None).cast("long").alias("record"))), "partial")
    cut = (pieces.select("file", "seq", "value").join(partial.where("record is not null"), "seq").groupBy("file", "record")
           .agg(F.sort_array(F.collect_list(F.struct("seq", "value"))).alias("all"))
           .select("file", F.array_join("all.value", magic).alias("value")))
    records = (pieces.select("file", "seq", "value").join(partial.select("seq"), "seq", "left_anti")
               .select("file", "value").unionByName(cut))
    head = F.substring_index("value", BREAK, 1)
    after = lambda text, first: F.substring(text, F.length(first) + len(BREAK) + 1, F.length(text))
    records = records.select("file", head.alias("head"), after("value", head).alias("block"))
    http = F.substring_index("block", BREAK, 1)
    records = records.withColumns({"http": http, "rest": after("block", http)})
    kind = F.lower(_field("WARC-Type"))
    payload = F.when(kind != "revisit", F.substring("rest", F.lit(1), F.length("rest") - len(BREAK)))
    return records.select(
        "file", kind.alias("record_type"), _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Target-URI").alias("url"), _field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha256:", "").alias("digest"),
        _field("Content-Length", "http").cast("long").alias("payload_bytes"), payload.alias("payload"))


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """What the archives say about each page, with size and digest taken from the payload itself
    where it is stored: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    page = lambda name: F.nullif(F.regexp_extract(name, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
