"""Comparison helpers: run reference SQL in DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return normalise(duck(folder).execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalise(df.collect())


def assert_same(df, folder: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"Spark row {a} != SQL row {b}"
