"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("trade_days", "ratio_bands", "recipients", "listings", "watchlist", "daily_bars", "minute_bars", "bar_payloads")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def close_enough(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    cols = spark_df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duck_rows(data_dir, sql)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(norm(r[i]) for i in idx) for r in drows]
    got.sort(key=_key)
    want.sort(key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        for c, x, y in zip(cols, g, w):
            if not close_enough(x, y):
                problems.append(f"{c}: {x!r} != {y!r} in {g} vs {w}")
                break
        if len(problems) > 5:
            break
    return problems
