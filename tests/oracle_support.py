"""Helpers for comparing a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["track_feed", "artist_feed", "feed_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of `sql` over the landed tables in `base_dir`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("~nan",)
        return ("f", f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    return ("s", str(v))


def _key(row: tuple) -> tuple:
    return tuple((k[0], round(k[1], 6)) if k[0] == "f" else k for k in row)


def _close(u, v) -> bool:
    if u == v:
        return True
    return u[0] == v[0] == "f" and math.isclose(u[1], v[1], rel_tol=1e-9, abs_tol=1e-9)


def first_difference(spark_cols: list[str], spark_rows: list, oracle_cols: list[str],
                     oracle_rows: list) -> str | None:
    """None when both hold the same multiset of rows, else a message."""
    if list(oracle_cols) != list(spark_cols):
        return f"columns differ: {spark_cols} vs {oracle_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            return f"first differing row: spark {x} vs oracle {y}"
    return None
