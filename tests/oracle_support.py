"""Comparing a Spark query with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

from feedworks.queries import cleaning, files, logs, monitoring, quality, warehouse

MODULES = [cleaning, files, quality, logs, monitoring, warehouse]


def query_function(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT * FROM ({sql}) AS q").fetchall()
    names = [d[0] for d in con.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel)


def spark_rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def compare(spark, root: str, name: str, sql: str):
    df = query_function(name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(root, sql, df.columns)
    missing = want - got
    extra = got - want
    return df.columns, missing, extra
