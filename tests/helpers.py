"""Comparison helpers: results as multisets of normalised tuples."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(folder: str, sql: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def parsed(text):
    return None if text is None else json.loads(text)
