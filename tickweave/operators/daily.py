"""Daily-bar features: metrics, trading-day offsets, rolling highs, activity.

All windows are partitioned by symbol and ordered by the dense trading-day
index, so a frame of k trading days is ``rangeBetween(-k, ...)`` on day_idx:
a suspension leaves a hole in the frame instead of shifting it.  A symbol has
at most one row per trading day, so no partition grows beyond the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, pct, price_limits as limit_exprs, round_away

BAR_COLS = ["open", "high", "low", "close", "prev_close"]


def by_symbol():
    """Window over one symbol's daily bars in trading-day order."""
    return Window.partitionBy("symbol").orderBy("day_idx")


def dedupe_daily(daily_bars: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date), hash-partitioned by symbol.

    Exact repeats collapse in a map-side hash aggregate; differing repeats
    resolve to the greatest (open, high, low, close, prev_close) so reruns
    agree.  The single shuffle is by symbol, which every trading-day window
    downstream reuses.
    """
    versions = daily_bars.dropDuplicates(["symbol", "trade_date", *BAR_COLS]).repartition("symbol")
    w = Window.partitionBy("symbol", "trade_date").orderBy(*[F.col(c).desc() for c in BAR_COLS])
    best = versions.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1)
    return best.select("symbol", "trade_date", *BAR_COLS)


def daily_base(daily_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicated bars on trading days with day_idx and exact decimal
    amplitude ``amp_x`` and change ``chg_x`` (NULL when prev_close is NULL or 0)."""
    bars = dedupe_daily(daily_bars).join(F.broadcast(calendar), "trade_date")
    return bars.withColumns(
        {
            "amp_x": pct(F.col("high") - F.col("low"), F.col("prev_close")),
            "chg_x": pct(F.col("close") - F.col("prev_close"), F.col("prev_close")),
        }
    )


def daily_metrics(base: DataFrame) -> DataFrame:
    """Public view of ``daily_base``: amplitude and pct_change as DOUBLE."""
    return base.select(
        "symbol",
        "trade_date",
        "day_idx",
        *BAR_COLS[:4],
        "prev_close",
        as_double(F.col("amp_x")).alias("amplitude"),
        as_double(F.col("chg_x")).alias("pct_change"),
    )


def at_offset(k: int, *cols: str) -> Column:
    """Struct of ``cols`` from the symbol's bar exactly k trading days earlier
    (k < 0 looks ahead); NULL when the symbol has no bar that day."""
    return F.max(F.struct(*cols)).over(by_symbol().rangeBetween(-k, -k))


def rolling_high(base: DataFrame) -> DataFrame:
    """high12 over day_idx [d-11, d] and high12_prior over [d-11, d-1]."""
    return base.select(
        "symbol",
        "trade_date",
        F.max("high").over(by_symbol().rangeBetween(-11, 0)).alias("high12"),
        F.max("high").over(by_symbol().rangeBetween(-11, -1)).alias("high12_prior"),
    )


def adjusted_bars(base: DataFrame, ref: DataFrame) -> DataFrame:
    """Prices up to the day of ``ref`` (one row, ``on_date``) at the value that a
    share has on that day.

    After a split or a dividend the previous close is restated; its ratio to the
    close before is the step by which all earlier prices change.  A bar's factor
    is the product of the later steps, taken backwards from the last bar, so no
    later bar plays a part and the last one keeps its prices.
    """
    upto = base.join(F.broadcast(ref.select("on_date")), F.col("trade_date") <= F.col("on_date"))
    before = F.lag("close").over(by_symbol())
    step = F.when((F.col("prev_close") != 0) & (before != 0), as_double(F.col("prev_close")) / as_double(before)).otherwise(F.lit(1.0))
    backwards = Window.partitionBy("symbol").orderBy(F.col("day_idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("step").over(backwards), F.lit(1.0))
    adjusted = upto.withColumn("step", step).withColumn("factor", factor)
    prices = [(as_double(F.col(c)) * F.col("factor")).alias(f"adj_{c}") for c in BAR_COLS[:4]]
    return adjusted.select("symbol", "trade_date", "factor", *prices)


def activity_stats(base: DataFrame, days: int = 9) -> DataFrame:
    """Mean amplitude (rounded half away from zero) and up-day count over the
    last ``days`` trading days, today included."""
    w = by_symbol().rangeBetween(-(days - 1), 0)
    return base.select(
        "symbol",
        "trade_date",
        as_double(round_away(F.avg("amp_x").over(w), 2)).alias("mean_amplitude"),
        F.count(F.when(F.col("close") > F.col("open"), 1)).over(w).cast("int").alias("up_days"),
        F.count(F.lit(1)).over(w).cast("int").alias("bars"),
    )


def price_limits(daily_bars: DataFrame) -> DataFrame:
    """Up and down limits for every (symbol, trade_date) with a previous close."""
    bars = dedupe_daily(daily_bars).where(F.col("prev_close").isNotNull())
    up, down = limit_exprs(F.col("symbol"), F.col("prev_close"))
    return bars.select("symbol", "trade_date", up.alias("limit_up"), down.alias("limit_down"))
