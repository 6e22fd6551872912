"""Minute bars: validation, delivery resolution, previous close, session
open and close, and the feed audit.

Partitioning plan.  Delivery resolution aggregates by (symbol, ts) with a
map-side partial aggregate, so floods of re-delivered copies collapse before
the shuffle.  Attaching the previous close joins on (symbol, trade_date),
which leaves the bars hash-partitioned by session; every session window and
session aggregate downstream reuses that partitioning.  A session holds at
most a few hundred bars, so no partition key is hot even on a whole-market
replay day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, clock, parse_clock, pct, round_even
from tickweave.operators.calendar import previous_day_map

PRICES = ["open", "close", "high", "low"]
BAR_VALUES = ["open", "close", "high", "low", "volume", "turnover"]
CLEAN_COLUMNS = [
    "symbol",
    "ts",
    "trade_date",
    "open",
    "close",
    "high",
    "low",
    "volume",
    "turnover",
    "prev_close",
]


def by_session():
    """Window over one session's bars in time order."""
    return Window.partitionBy("symbol", "trade_date").orderBy("ts")


def session_window():
    """Window over all bars of one session."""
    return Window.partitionBy("symbol", "trade_date")


def is_valid_bar(df: DataFrame):
    """All four prices present and high >= low."""
    cond = F.col("high") >= F.col("low")
    for c in PRICES:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_deliveries(minute_bars: DataFrame, placed: bool = False) -> DataFrame:
    """Valid rows, one per (symbol, ts): the latest received_at wins.

    Exact copies collapse first in a hash aggregate that combines map-side,
    so a flood of re-deliveries of one bar never reaches a single task.  The
    remaining versions are shuffled once by session and the latest is picked
    by a window per (symbol, trade_date, ts); the result stays partitioned by
    session for every downstream join, window and aggregate.  Rows ``placed`` by
    symbol and their ``trade_date`` already are not shuffled at all.
    """
    valid = minute_bars.where(is_valid_bar(minute_bars))
    if placed:
        versions = valid.dropDuplicates(["symbol", "trade_date", "ts", "received_at", *BAR_VALUES])
    else:
        versions = valid.dropDuplicates(["symbol", "ts", "received_at", *BAR_VALUES])
        versions = versions.withColumn("trade_date", F.to_date("ts")).repartition("symbol", "trade_date")
    order = [F.col("received_at").desc()] + [F.col(c).desc() for c in BAR_VALUES]
    w = Window.partitionBy("symbol", "trade_date", "ts").orderBy(*order)
    latest = versions.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1)
    return latest.select("symbol", "ts", "trade_date", *BAR_VALUES)


def previous_by_day(daily: DataFrame, calendar: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """(symbol, trade_date) -> the symbol's daily bar on the trading day before.

    ``daily`` is ``daily_base`` output.  Each bar fans out to the calendar days
    that follow it up to the next trading day (weekends and holidays included),
    so consumers join on their own trade_date.  ``dates`` as in
    ``previous_day_map``.
    """
    days = previous_day_map(calendar, dates)
    return daily.join(F.broadcast(days), daily.trade_date == days.prev_date).select(
        "symbol",
        F.col("day").alias("trade_date"),
        F.col("close").alias("prev_close"),
        F.col("chg_x").alias("prev_chg_x"),
    )


def clean_minute_bars(minute_bars: DataFrame, previous: DataFrame, placed: bool = False) -> DataFrame:
    """Validated, deduplicated bars with trade_date and previous close P.

    ``previous`` is ``previous_by_day`` output.  Keeps ``prev_chg_x`` (the
    previous day's exact percent change) for the opening screens.  ``placed`` as
    in ``latest_deliveries``.
    """
    return latest_deliveries(minute_bars, placed).join(previous, ["symbol", "trade_date"], "left")


def clean_view(bars: DataFrame) -> DataFrame:
    return bars.select(*CLEAN_COLUMNS)



def priced(bars: DataFrame) -> DataFrame:
    """Bars whose previous close can be divided by."""
    return bars.where(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0))


def session_open_price(bars: DataFrame, first_bar: str = "09:31") -> DataFrame:
    """Open, low and close of each session's first bar (NULL when it is missing)."""
    is_first = clock(F.col("ts")) == parse_clock(first_bar)
    return bars.groupBy("symbol", "trade_date").agg(
        F.max(F.when(is_first, F.col("open"))).alias("open"),
        F.max(F.when(is_first, F.col("low"))).alias("o1_low"),
        F.max(F.when(is_first, F.col("close"))).alias("o1_close"),
    )


def close_aggs(t: Column, close_time: str = "14:59") -> list[Column]:
    """Day low and high over all bars and the close of the close_time bar."""
    t_close = parse_clock(close_time)
    return [
        F.min("low").alias("day_low"),
        F.max("high").alias("day_high"),
        F.max(F.when(t == t_close, F.col("close"))).alias("day_close"),
        F.count(F.when(t == t_close, 1)).alias("close_bars"),
    ]


def closes_from_aggs(agg: DataFrame) -> DataFrame:
    """Closed sessions (those with a close_time bar) with realised amplitude."""
    closed = agg.where(F.col("close_bars") > 0)
    P = F.col("prev_close")
    return closed.select(
        "symbol",
        "trade_date",
        "prev_close",
        F.col("day_low").alias("low"),
        F.col("day_high").alias("high"),
        F.col("day_close").alias("close"),
        as_double(round_even(pct(F.col("day_high") - F.col("day_low"), P))).alias("real_amplitude"),
    )


def close_sessions(bars: DataFrame, close_time: str = "14:59") -> DataFrame:
    """Day low and high over all bars, close of the close_time bar and the
    realised amplitude; sessions without that bar stay unclosed."""
    t = clock(F.col("ts"))
    agg = priced(bars).groupBy("symbol", "trade_date").agg(
        F.max("prev_close").alias("prev_close"), *close_aggs(t, close_time)
    )
    return closes_from_aggs(agg)


def closes_of(bars: DataFrame, previous: DataFrame, close_time: str = "14:59") -> DataFrame:
    """``close_sessions`` of bars that lack their previous close.  It is joined to
    the sessions and not to every bar."""
    sessions = bars.groupBy("symbol", "trade_date").agg(*close_aggs(clock(F.col("ts")), close_time))
    return closes_from_aggs(priced(sessions.join(previous, ["symbol", "trade_date"])))


def last_closed_sessions(minute_bars: DataFrame, previous: DataFrame, close_time: str = "14:59") -> DataFrame:
    """Each symbol's latest session that ``close_sessions`` would close, with its
    previous close.  Only the bars of ``close_time`` tell, so no others are compared."""
    at_close = minute_bars.where(is_valid_bar(minute_bars) & (clock(F.col("ts")) == parse_clock(close_time)))
    sessions = at_close.select("symbol", F.to_date("ts").alias("trade_date")).distinct()
    last = priced(sessions.join(previous, ["symbol", "trade_date"])).groupBy("symbol").agg(F.max(F.struct("trade_date", "prev_close")).alias("s"))
    return last.select("symbol", "s.trade_date", "s.prev_close")


def last_closes(minute_bars: DataFrame, previous: DataFrame, close_time: str = "14:59") -> DataFrame:
    """Each symbol's latest row of ``close_sessions``; the bars of earlier sessions are not
    shuffled.  Meant for watched symbols: one row of each is broadcast."""
    last = last_closed_sessions(minute_bars, previous, close_time)
    bars = minute_bars.withColumn("trade_date", F.to_date("ts")).join(F.broadcast(last), ["symbol", "trade_date"], "left_semi")
    return closes_of(latest_deliveries(bars.select(*minute_bars.columns)), last, close_time)


def minute_bar_audit(minute_bars: DataFrame) -> DataFrame:
    """Per date of ts: counts of rows, bars, repeats, revisions, invalid,
    late and missing first / last bars, over every stored row."""
    cols = [c for c in minute_bars.columns]
    distinct_rows = minute_bars.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    invalid = ~F.coalesce(is_valid_bar(minute_bars), F.lit(False))
    late = F.to_date("received_at") > F.to_date("ts")
    per_bar = distinct_rows.groupBy("symbol", "ts").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(invalid, F.col("copies")).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("late_rows"),
    )
    t = clock(F.col("ts"))
    per_session = per_bar.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.col("versions")).alias("versions"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("revised_bars"),
        F.sum("invalid_rows").alias("invalid_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max(t == parse_clock("09:31")).alias("has_0931"),
        F.max(t == parse_clock("14:59")).alias("has_1459"),
    )
    per_day = per_session.groupBy("trade_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("bars").alias("bars"),
        (F.sum("rows") - F.sum("versions")).alias("repeat_rows"),
        F.sum("revised_bars").alias("revised_bars"),
        F.sum("invalid_rows").alias("invalid_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(~F.col("has_0931"), 1)).alias("missing_0931"),
        F.count(F.when(~F.col("has_1459"), 1)).alias("missing_1459"),
    )
    return per_day.select(
        "trade_date",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in [
                "rows",
                "bars",
                "repeat_rows",
                "revised_bars",
                "invalid_rows",
                "late_rows",
                "sessions",
                "missing_0931",
                "missing_1459",
            ]
        ],
    )
