"""Each query with SQL beside its code gives the same rows in Spark as that SQL does in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from bookingpulse import jobs
from bookingpulse.expected_sql import expected_sql

TABLES = ["booking_attempts", "fare_quotes", "booking_extract_lines", "incident_log", "route_watchlist"]
SQL = expected_sql()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:26]
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = str(data_root / request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, name):
    path, con = folder
    got = getattr(jobs, name)(spark, path)
    expected = con.execute(SQL[name])
    assert got.columns == [d[0] for d in expected.description]
    a, b = _sorted(got.collect()), _sorted(expected.fetchall())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
