"""The operators applied to the whole tables of a folder.

Each function takes a session and the folder that holds the tables as Parquet and
returns one row per document, page or query vector with counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import bpe, collocations, licenses, mixing, packing, quality, repeats, simhash, token_counts, toxicity, vector_search, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, in mixing order."""
    return mixing.schedule(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish_time")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    vectors = vector_search.usable(_table(spark, folder, "embeddings"))
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that earlier ones have."""
    return repeats.without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.verdicts(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.digests(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report what these say about each page."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    return warc.page_records(spark, path)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document with its offending spans."""
    return toxicity.scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in each document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and in subword tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into training sequences."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
