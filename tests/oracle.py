"""Comparing a DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("aqi_history", "aqi_annual", "aqi_responses", "refresh_scope", "aqi_site_readings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: [(x is None, str(x)) for x in r])


def assert_same(df, con, sql: str) -> int:
    rel = con.sql(sql)
    want = canonical(rel.fetchall())
    got = canonical([tuple(r) for r in df.collect()])
    assert list(df.columns) == list(rel.columns)
    assert len(got) == len(want)
    assert got == want
    return len(got)
