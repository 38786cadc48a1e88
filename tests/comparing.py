"""Compares query results with those of SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "movie_ratings", "viewers", "films", "occupations", "age_bands", "rating_lines",
    "viewer_lines", "film_lines", "pair_lines", "products", "warehouse_stock", "rating_feed",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every warehouse table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
