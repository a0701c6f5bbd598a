"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tests.conftest import TABLES


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(df, root: str, sql: str):
    """The Spark DataFrame and the SQL return the same multiset of rows (columns by name)."""
    cols, want = duck(root, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in want]
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        assert a == b, f"\nspark: {a}\nsql:   {b}\ncolumns: {cols}"
