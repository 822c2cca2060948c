"""Compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("hotels", "room_types", "channels", "calendar_days", "rate_cards", "inventory",
              "bookings", "group_blocks", "group_members", "market_nights")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _sort_key(row):
    # Exact columns first, so float noise cannot reorder rows.
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple((x is None, round(x, 6) if x is not None else 0.0) for x in row
                   if isinstance(x, float) or x is None)
    return exact, approx


def _same_row(a, b, rel, abs_) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same_row(x, y, rel, abs_) for x, y in zip(a, b))
    return _same(a, b, rel, abs_)


def assert_same_rows(df, sql: str, folder: str, rel: float = 1e-6, abs_: float = 1e-6) -> int:
    """``df`` holds the same multiset of rows as the SQL over ``folder``; returns the count."""
    cols, drows = duck_rows(sql, folder)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    want = sorted((tuple(_norm(v) for v in r) for r in drows), key=_sort_key)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same_row(g, w, rel, abs_), f"job {g} vs sql {w}"
    return len(want)
