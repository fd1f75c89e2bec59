"""Comparison helpers: run cross-check SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def assert_frame_matches_sql(df, folder: str, sql: str, places: int = 6):
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalize(df.collect(), places)
    exp = normalize(expected, places)
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
