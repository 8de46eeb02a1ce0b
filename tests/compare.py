"""Order-insensitive comparison of a Spark result with a DuckDB statement over the
same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("neo_feed", "neo_approaches", "neo_staged", "price_paid", "street_codes", "resorts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    return tuple((t[0], str(t[1:])) for t in row)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-9 * max(abs(x), abs(y), 1e-300)
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
        return a[1] == b[1]
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
        return a[1] == b[1]
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, limit=5):
    """Return a list of messages; empty when the multisets agree."""
    if len(spark_rows) != len(duck_rows):
        msgs = [f"row count {len(spark_rows)} != {len(duck_rows)}"]
    else:
        msgs = []
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            msgs.append(f"spark {x} != duckdb {y}")
            if len(msgs) >= limit:
                break
    return msgs
