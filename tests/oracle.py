"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "geomarts"
TABLES = ("geo_events", "geo_cities", "event_feed")


def reference_sql(name: str) -> str:
    hits = list(PACKAGE.rglob(f"{name}.sql"))
    assert len(hits) == 1, f"expected one {name}.sql, found {hits}"
    return hits[0].read_text()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c], 6) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, cols=None):
    rel = con.sql(sql)
    names = rel.columns
    cols = cols or names
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], 6) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, cols=None, digits_tol=1e-6):
    """Same columns (in order) and the same multiset of rows, floats within tolerance."""
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols or df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mism = []
    for g, w in zip(got, want):
        if g != w and not _close(g, w, digits_tol):
            mism.append((g, w))
    assert not mism, f"{len(mism)} rows differ, e.g. {mism[:3]}"


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(x == y or _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b
