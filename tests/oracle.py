"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "job_runs",
    "tool_log",
    "project_aliases",
    "project_registry",
    "project_plan",
    "milestone_map",
    "projects",
    "allocations",
    "staff_directory",
    "city_zones",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, con, sql: str) -> int:
    """Assert the Spark DataFrame and the DuckDB query hold the same multiset of rows."""
    got = normalise(df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = normalise(cur.fetchall())
    assert names == df.columns, (names, df.columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"
    return len(got)
