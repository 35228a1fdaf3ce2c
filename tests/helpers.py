"""Comparing Spark results with DuckDB expected-result SQL and with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["raw_history", "stock_prices", "wide_history", "watchlists", "quote_messages", "trade_frames"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _key(t):
    out = []
    for x in t:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((1, float(x)))
        else:
            out.append((2, repr(x)))
    return tuple(out)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(folder, sql, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    bad = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df, folder, sql, ordered=False, drop=()):
    cols = [c for c in df.columns if c not in drop]
    assert_same_rows(spark_rows(df, cols), duck_rows(folder, sql, cols), ordered)
