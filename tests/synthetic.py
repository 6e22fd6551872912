"""Small market tables built by the tests themselves, written as Parquet in
the layout the jobs read.  Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tickweave.sources.tables import SCHEMAS

BANDS = [
    (1, "RANGE", D("0"), D("2.5"), D("2.0")),
    (2, "RANGE", D("2.5"), D("3"), D("2.0")),
    (3, "RANGE", D("3"), D("4"), D("1.8")),
    (4, "RANGE", D("4"), D("6"), D("1.5")),
    (5, "RANGE", D("6"), D("1000"), D("1.2")),
    (6, "RISE_NUM", D("0"), D("1"), D("3")),
    (7, "RISE_NUM", D("1"), D("3"), D("5")),
    (8, "RISE_NUM", D("3"), D("4"), D("6")),
    (9, "RISE_NUM", D("4"), D("1000"), D("8")),
]

DAYS = [dt.date(2025, 1, d) for d in (2, 3, 6, 7, 8, 9, 10, 13, 14)]


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def write_tables(spark, folder: str, **rows) -> str:
    """Write each table (rows given as tuples in schema order; missing tables empty)."""
    defaults = {"trade_days": [(d,) for d in DAYS], "ratio_bands": BANDS}
    for name in SCHEMAS:
        data = rows.get(name, defaults.get(name, []))
        spark.createDataFrame(data, ddl(name)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def minute(day: dt.date, hhmm: str) -> dt.datetime:
    h, m = (int(x) for x in hhmm.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m)


def bar(symbol, ts, o, c, h, low, received=None, volume=100):
    o, c, h, low = (D(str(x)) if x is not None else None for x in (o, c, h, low))
    return (symbol, ts, o, c, h, low, volume, D("1000.00"), received or ts + dt.timedelta(seconds=30))


def clock_range(start: str, count: int):
    h, m = (int(x) for x in start.split(":"))
    out = []
    for _ in range(count):
        out.append(f"{h:02d}:{m:02d}")
        m += 1
        if m == 60:
            h, m = h + 1, 0
    return out


def opening_bars(symbol, day, low, high, up_bars, trend, count=12, start="09:31"):
    """Opening-window bars with the given extremes, number of up bars
    (open <= close) and trend (which extreme comes later)."""
    low, high = D(str(low)), D(str(high))
    times = clock_range(start, count)
    if low == high:
        return [bar(symbol, minute(day, t), low, low, low, low) for t in times]
    mid = low + D("0.01")
    lo_i, hi_i = (1, count - 2) if trend == 1 else (count - 2, 1)
    rows = []
    for i, t in enumerate(times):
        if i < up_bars:
            o, c = mid, mid
        else:
            o, c = mid + D("0.01"), mid
        h, lw = max(o, c), min(o, c)
        if i == hi_i:
            h = high
        if i == lo_i:
            lw = low
        rows.append(bar(symbol, minute(day, t), o, c, h, lw))
    return rows


def daily(symbol, day, o, h, low, c, p, name=None):
    vals = [D(str(x)) if x is not None else None for x in (o, h, low, c, p)]
    return (symbol, day, name, *vals)
