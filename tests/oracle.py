"""Compare a Spark job's rows with the reference SQL evaluated by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from cadenza.sources.staging import STAGING_TABLES


def duck(folder: str, sql: str, **tables):
    """Rows of ``sql`` over the staging tables of a folder and further tables by name."""
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table)
    con.execute("SET TimeZone='UTC'")
    for t in STAGING_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01"))) if v == v.to_integral_value() or abs(v.as_tuple().exponent) <= 2 else str(round(float(v), 6))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches(df, folder: str, sql: str, **tables):
    cols, expected = duck(folder, sql, **tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(rows_of(df))
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
