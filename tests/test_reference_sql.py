"""Every report with reference SQL equals DuckDB over the same tables."""

import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from playtally.plans import reports
from playtally.reference_sql import reference_sql

TABLES = ["game_actions", "messages", "word_count_lines"]
SQL = reference_sql()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return str(value)
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, folder, duck, name):
    result = getattr(reports, name)(spark, folder)
    expected = duck.execute(SQL[name])
    assert [d[0] for d in expected.description] == result.columns
    got = Counter(tuple(_norm(v) for v in r) for r in result.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected.fetchall())
    assert got == want
