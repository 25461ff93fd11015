"""Comparison of Spark results with DuckDB reference SQL over the same stored feeds."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = ["purchases", "readings", "posts", "messages", "usage_lines", "colour_lines",
         "people_lines", "stock_lines", "cars", "bands", "guitars", "players"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    got = normalise(spark_df.collect(), ordered)
    want = normalise(sql_rows(folder, sql), ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
