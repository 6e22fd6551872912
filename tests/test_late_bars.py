"""Streams count the bars that arrived in time, however the feed is cut, and
signals wait for their forecast."""

import datetime as dt

import pytest

from tests.synthetic import bar, daily, minute
from tickweave.operators.daily import rolling_high
from tickweave.operators.forecast import band_table


def late(symbol, day, hhmm, low, high, after):
    """A made-up bar with extreme prices that arrives minutes after its time."""
    ts = minute(day, hhmm)
    return bar(symbol, ts, 10, 10, high, low, received=ts + dt.timedelta(minutes=after))


def sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_percent_rules_without_division(spark):
    from tickweave.functions.exprs import dec, pct, pct_above, pct_below

    values = [(a, b) for a in ("-3.00", "0.00", "3.00", "3.01") for b in ("-100.00", "0.00", "100.00", None)]
    rows = spark.createDataFrame(values, "a string, b string").selectExpr("CAST(a AS decimal(12,2)) a", "CAST(b AS decimal(12,2)) b")
    exact = pct(rows.a, rows.b)
    for above, divided in ((pct_above(rows.a, rows.b, 3), exact > dec(3)), (pct_below(rows.a, rows.b, 3), exact < dec(3))):
        assert rows.where(~above.eqNullSafe(divided)).count() == 0
