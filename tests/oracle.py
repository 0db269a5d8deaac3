"""Compare a Spark result with the same report computed by DuckDB over the raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from wardbook.sources.model import TABLES


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 9):
    """A hashable, order-free form of a result value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(((str(k), canon(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, sorted((tuple(canon(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(canon(x, digits) for x in r) for r in cur.fetchall()), key=repr)


def assert_same(df, con, sql: str, digits: int = 9) -> int:
    """Same columns (by name, in order) and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = sql_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:5]
        only_d = [r for r in d_rows if r not in s_rows][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
    return len(s_rows)
