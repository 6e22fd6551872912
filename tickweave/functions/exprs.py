"""Column expressions shared by the operators.

Prices are DECIMAL(12,2).  Every percentage and ratio that decides a rule is
computed as an exact decimal (Spark widens the scale of a decimal quotient to
at least 14 digits here, far finer than the distance between a price ratio and
any threshold), and converted to DOUBLE only when it is reported.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder name for a security whose name is not known.
UNKNOWN_NAME = "未知"


def dec(value) -> Column:
    """Exact decimal literal (0.7 is DECIMAL(1,1), not a double)."""
    return F.lit(Decimal(str(value)))


def pct(num: Column, base: Column) -> Column:
    """100 * num / base as an exact decimal; NULL when base is NULL or 0."""
    return F.try_divide(num * dec(100), base)


def pct_above(num: Column, base: Column, level) -> Column:
    """Whether 100 * num / base > level, exactly but without the costly
    decimal division; NULL when base is NULL or 0."""
    scaled, bound = num * dec(100), base * dec(level)
    return F.when(base > 0, scaled > bound).when(base < 0, scaled < bound)


def pct_below(num: Column, base: Column, level) -> Column:
    """Whether 100 * num / base < level, as ``pct_above``."""
    return pct_above(-num, base, -Decimal(str(level)))


def pct_reported(num: Column, base: Column) -> Column:
    """100 * num / base in DOUBLE, for reported values that decide no rule.

    Used where num involves trade points carrying 11 decimals: an exact
    decimal quotient would have to drop scale to fit 38 digits.
    """
    return F.when(base != 0, F.lit(100.0) * num.cast("double") / base.cast("double"))


def ratio(num: Column, base: Column) -> Column:
    """num / base as an exact decimal; NULL when base is NULL or 0."""
    return F.try_divide(num, base)


def as_double(c: Column) -> Column:
    return c.cast("double")


def round_even(c: Column, scale: int = 2) -> Column:
    """Half-to-even rounding, as Python's round() on a Decimal."""
    return F.bround(c, scale)


def round_away(c: Column, scale: int = 2) -> Column:
    """Half-away-from-zero rounding, as SQL ROUND on a decimal."""
    return F.round(c, scale)


def parse_clock(hhmm: str) -> int:
    """'09:42' or '09:42:00' -> seconds after midnight."""
    parts = [int(p) for p in hhmm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return h * 3600 + m * 60 + s


def clock(ts: Column) -> Column:
    """Seconds after midnight of a TIMESTAMP_NTZ (exchange wall time)."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)



def starts_with(symbol: Column, prefix: str) -> Column:
    return symbol.startswith(prefix)


def price_limits(symbol: Column, prev_close: Column, board_rules: bool = True):
    """Daily up / down limits, unrounded.

    With board rules, codes starting '300' move 20 % a day and all others 10 %;
    without them every code gets 10 %.
    """
    if board_rules:
        growth = starts_with(symbol, "300")
        up = F.when(growth, prev_close * dec("1.2")).otherwise(prev_close * dec("1.1"))
        down = F.when(growth, prev_close * dec("0.8")).otherwise(prev_close * dec("0.9"))
    else:
        up = prev_close * dec("1.1")
        down = prev_close * dec("0.9")
    return up.cast("decimal(14,3)"), down.cast("decimal(14,3)")


def strip_spaces(c: Column) -> Column:
    """Trim ASCII and full-width white space at both ends."""
    return F.regexp_replace(c, r"^[\s　]+|[\s　]+$", "")


def qualified_symbol(symbol: Column, exchange: Column) -> Column:
    """Vendor code: symbol plus exchange suffix.

    The stored exchange wins when present; otherwise codes starting '00' get
    '.XSHE' and every other code '.XSHG' (so '300' codes get '.XSHG').
    """
    ex = F.upper(strip_spaces(exchange))
    fallback = F.when(starts_with(symbol, "00"), F.lit(".XSHE")).otherwise(F.lit(".XSHG"))
    return F.when(ex.isNotNull() & (F.length(ex) > 0), F.concat(symbol, F.lit("."), ex)).otherwise(
        F.concat(symbol, fallback)
    )
