"""Per-bar features: average price, change from previous close, minute move
and running counts of sharp up and down minutes.

All windows are per session (symbol, trade_date) in time order, the key the
clean bars are already partitioned by, so the features add a sort but no
shuffle.  A session is bounded by the trading day, so no window partition can
grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, dec, pct, round_even
from tickweave.operators.bars import by_session, priced

def running():
    return by_session().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def minute_features(bars: DataFrame, threshold: str = "1") -> DataFrame:
    """Adds avg_x, chg_x, move_x, surge_count and plunge_count to priced bars.

    The move is the change of the exact bar average from the session's
    previous bar (across gaps and the lunch break), in percent of P; a
    session's first bar uses close - open.  Counters include the current bar.
    """
    P = F.col("prev_close")
    avg = ((F.col("open") + F.col("close") + F.col("high") + F.col("low")) * dec("0.25")).cast("decimal(16,4)")
    b = priced(bars).withColumns({"avg_x": avg, "chg_x": pct(F.col("close") - P, P)})
    prev_avg = F.lag("avg_x").over(by_session())
    move = F.when(prev_avg.isNull(), pct(F.col("close") - F.col("open"), P)).otherwise(
        pct(F.col("avg_x") - prev_avg, P)
    )
    b = b.withColumn("move_x", move)
    level = dec(threshold)
    return b.withColumns(
        {
            "surge_count": F.sum(F.when(F.col("move_x") >= level, 1).otherwise(0)).over(running()).cast("int"),
            "plunge_count": F.sum(F.when(F.col("move_x") <= -level, 1).otherwise(0)).over(running()).cast("int"),
        }
    )


def features_view(feat: DataFrame) -> DataFrame:
    return feat.select(
        "symbol",
        "ts",
        "trade_date",
        as_double(round_even(F.col("avg_x"))).alias("avg_price"),
        as_double(F.col("chg_x")).alias("pct_change"),
        as_double(F.col("move_x")).alias("move_pct"),
        "surge_count",
        "plunge_count",
    )


def held_symbols(watchlist: DataFrame) -> DataFrame:
    """(symbol, held): held is true when any of the symbol's rows holds it."""
    return watchlist.groupBy("symbol").agg(F.coalesce(F.bool_or("held"), F.lit(False)).alias("held"))


def move_events(feat: DataFrame, watchlist: DataFrame, threshold: str = "1") -> DataFrame:
    """One event per bar with |move| >= threshold, with the held flag."""
    level = dec(threshold)
    ev = feat.where((F.col("move_x") >= level) | (F.col("move_x") <= -level))
    ev = ev.join(held_symbols(watchlist), "symbol", "left")
    return ev.withColumn("held", F.coalesce(F.col("held"), F.lit(False)))


def move_events_view(ev: DataFrame, threshold: str = "1") -> DataFrame:
    level = dec(threshold)
    m = F.col("move_x")
    return ev.select(
        "symbol",
        "ts",
        "trade_date",
        "surge_count",
        "plunge_count",
        as_double(F.when(m >= level, round_even(m))).alias("rise_pct"),
        as_double(F.when(m <= -level, round_even(m))).alias("fall_pct"),
        as_double(round_even(F.col("chg_x"))).alias("pct_change"),
        "held",
    )
