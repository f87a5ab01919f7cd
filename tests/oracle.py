"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from leakwatch import schemas


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        # Maps and structs alike become sorted (key, value) pairs.
        return tuple(sorted(((normalize(k), normalize(v)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = [tuple(normalize(v) for v in r) for r in s_rows]
    right = [tuple(normalize(v) for v in r) for r in d_rows]
    if not ordered:
        left = sorted(left, key=repr)
        right = sorted(right, key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
    return len(left)
