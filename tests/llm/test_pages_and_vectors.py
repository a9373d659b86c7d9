"""WARC round trips and vector search against brute force."""

import hashlib

import numpy as np
import pytest

from playtally.llm import vector_search, warc


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_give_back_every_page(spark, tmp, compression):
    """The payloads with record headers inside are made up to mislead the reader."""
    trap = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n" + "é" * 60
    pages = [(1, "u", None), (2, "a b\r\nWARC/1.1\r\n", trap), (3, None, trap), (4, "u", ""), (5, "u", "y" * 99),
             (6, "u", "y" * 99), (7, "u", trap + "\r\n\r\n"), (8, "u", trap[:trap.index("abcde") + 5]), (9, "u", trap * 3),
             (None, "u", "lost")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archive(table, tmp + "/archive", compression=compression)
    got = {r.page_id: tuple(r)[1:] for r in warc.page_records(spark, tmp + "/archive").collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        again = page == 3
        assert got[page] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                             2 if again else None)


def test_other_archives_lose_no_record(spark, tmp):
    """Made-up records of an older version, one of them without a length."""
    record = lambda name, length: (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\n{length}\r\n"
                                            "HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n")
    full = "Content-Length: 23\r\n"
    with open(f"{tmp}/a.warc", "w", newline="") as file:
        file.write(record("a", full) + record("b", "") + record("c", full) + record("d", full))
    with pytest.raises(ValueError, match="WARC/1.1"):
        warc.read_archive(spark, f"{tmp}/a.warc")
    got = warc.read_archive(spark, f"{tmp}/a.warc", version="1.0").collect()
    assert sorted((r.record_id, r.payload) for r in got) == [(f"<{n}>", "body") for n in "abcd"]


def test_empty_archives_have_no_records(spark, tmp):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), tmp + "/none")
    assert warc.page_records(spark, tmp + "/none").count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_search_finds_the_largest_inner_products(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    data[100:400] = data[100]
    vectors = vector_search.usable(_vectors(spark, [(i, x.tolist(), 0) for i, x in enumerate(data)]))
    rows = vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=20).toPandas()
    wide, hits = data.astype(float), 0
    for query, found in rows.groupby("query_id"):
        score = wide @ wide[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:20]) & set(found["vec_id"]))
        assert sorted(found["rank"]) == list(range(1, 21))
        assert np.allclose(found["score"], score[found["vec_id"]])
    assert hits / len(rows) >= 0.9


def test_search_reads_more_lists_where_few_miss_neighbours(spark):
    data = np.random.default_rng(4).normal(size=(4000, 24)).astype(np.float32)
    vectors = vector_search.usable(_vectors(spark, [(i, x.tolist(), 0) for i, x in enumerate(data)]))
    rows = vector_search.search(vectors, vectors.where("vec_id % 40 = 0"), k=20, list_size=32, reads=4).toPandas()
    wide = data.astype(float)
    np.fill_diagonal(score := wide @ wide.T, -np.inf)
    hits = sum(len(set(np.argsort(-score[q])[:20]) & set(found["vec_id"])) for q, found in rows.groupby("query_id"))
    assert hits / (100 * 20) >= 0.9


def test_search_skips_unusable_vectors_and_returns_all_of_a_few(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1), (3, [0.0, 0.0], 1), (4, None, 1),
            (5, [float("nan"), 1.0], 1), (6, [None, 1.0], 1), (7, [1.0], 1), (None, [1.0, 1.0], 1), (2, [0.5, 0.5], 1)]
    vectors = vector_search.usable(_vectors(spark, rows))
    found = vector_search.search(vectors, vectors.where("vec_id = 0"), k=20).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 0.5), (2, 2, 0.5)]
    assert vector_search.search(vectors.limit(0), vectors.limit(0)).count() == 0
