"""Trading calendar: dense day index, day offsets and date resolution.

The calendar is a dimension of about 250 rows per year of history, so the
unpartitioned windows and broadcasts here stay small however many symbols or
bars the other tables hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_trade_calendar(trade_days: DataFrame) -> DataFrame:
    """One row per distinct trading date with day_idx 1, 2, 3, ... ascending."""
    days = trade_days.select("trade_date").where(F.col("trade_date").isNotNull()).distinct()
    w = Window.orderBy("trade_date")
    return days.select("trade_date", F.row_number().over(w).cast("int").alias("day_idx"))


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_day(calendar: DataFrame, on=None) -> DataFrame:
    """One-row frame (on_date, on_idx): the given date, or the latest trading day.

    A date that is not a trading day keeps on_idx NULL.  The row is joined to
    the data rather than collected, so no value passes through the driver.
    """
    if on is None:
        return calendar.agg(F.max("trade_date").alias("on_date")).join(
            calendar.select(F.col("trade_date").alias("on_date"), F.col("day_idx").alias("on_idx")),
            "on_date",
            "left",
        )
    day = as_date(on)
    return calendar.sparkSession.range(1).select(F.lit(day).alias("on_date")).join(
        calendar.select(F.col("trade_date").alias("on_date"), F.col("day_idx").alias("on_idx")),
        "on_date",
        "left",
    )


# Calendar days past the last trading day that always map to it.
MAP_HORIZON_DAYS = 30


def previous_day_map(calendar: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Every calendar day from the first trading day to a month after the last,
    with the trading day strictly before it (prev_date, prev_idx).

    ``dates`` (column day) adds the days of a feed that runs further ahead of
    its calendar, so that every bar finds its previous trading day.  Joining on
    a plain calendar day keeps bar tables partitioned by (symbol, trade_date).
    """
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = bounds.select(
        F.explode(F.sequence("lo", F.date_add("hi", MAP_HORIZON_DAYS))).alias("day")
    )
    if dates is not None:
        ahead = dates.join(F.broadcast(bounds), F.col("day") > F.date_add("hi", MAP_HORIZON_DAYS)).select("day")
        days = days.union(ahead.distinct())
    marked = days.join(calendar, days.day == calendar.trade_date, "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return marked.select(
        "day",
        F.last("trade_date", ignorenulls=True).over(w).alias("prev_date"),
        F.last("day_idx", ignorenulls=True).over(w).alias("prev_idx"),
    )


def recent_trading_days(calendar: DataFrame, as_of=None, n: int = 12) -> DataFrame:
    """The n latest trading days on or before as_of (default: the latest), back = 0, 1, ..."""
    if as_of is None:
        limit = calendar.agg(F.max("trade_date").alias("as_of"))
    else:
        limit = calendar.sparkSession.range(1).select(F.lit(as_of_date(as_of)).alias("as_of"))
    eligible = calendar.crossJoin(F.broadcast(limit)).where(F.col("trade_date") <= F.col("as_of"))
    w = Window.orderBy(F.col("trade_date").desc())
    ranked = eligible.select("trade_date", (F.row_number().over(w) - 1).cast("int").alias("back"))
    return ranked.where(F.col("back") < n)


def as_of_date(value):
    return as_date(value)


def flag_trading_days(calendar: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Every calendar date in [from, to] (default: the calendar's span) with is_trading."""
    bounds = calendar.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    lo = F.lit(as_date(date_from)) if date_from is not None else F.col("lo")
    hi = F.lit(as_date(date_to)) if date_to is not None else F.col("hi")
    days = bounds.where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("trade_date"))
    trading = calendar.select("trade_date", F.lit(True).alias("is_trading"))
    return days.join(F.broadcast(trading), "trade_date", "left").select(
        "trade_date", F.coalesce("is_trading", F.lit(False)).alias("is_trading")
    )
