"""Universe of securities: vendor codes, listing discovery, replay universe
and the daily loader's work list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.exprs import UNKNOWN_NAME, qualified_symbol
from tickweave.operators.calendar import as_date

# Candidate code ranges probed for new listings: (prefix, first, last
# inclusive, digits after the prefix).  9,698 codes in all.
CANDIDATE_RANGES = (
    ("00", 3000, 5999, 4),
    ("300", 300, 998, 3),
    ("60", 1000, 5999, 4),
    ("688", 0, 998, 3),
)


def qualified_symbols(listings: DataFrame) -> DataFrame:
    return listings.select("symbol", qualified_symbol(F.col("symbol"), F.col("exchange")).alias("qualified"))


def candidate_symbols(spark: SparkSession, ranges=CANDIDATE_RANGES) -> DataFrame:
    parts = None
    for prefix, lo, hi, width in ranges:
        codes = spark.range(lo, hi + 1).select(
            F.concat(F.lit(prefix), F.lpad(F.col("id").cast("string"), width, "0")).alias("symbol")
        )
        parts = codes if parts is None else parts.unionByName(codes)
    return parts


def discover_listings(candidates: DataFrame, daily_bars: DataFrame, listings: DataFrame, on_day: DataFrame) -> DataFrame:
    """Candidates with a daily bar on the probe date that are not listed yet."""
    traded = daily_bars.join(F.broadcast(on_day.select("on_date")), F.col("trade_date") == F.col("on_date")).select("symbol")
    found = candidates.join(traded, "symbol", "left_semi").join(listings.select("symbol"), "symbol", "left_anti")
    exchange = F.when(F.col("symbol").startswith("00"), "XSHE").otherwise("XSHG")
    return found.select("symbol", F.lit(UNKNOWN_NAME).alias("name"), exchange.alias("exchange"))


def replay_universe(listings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Listed symbols outside the '688' board with their latest close and
    previous close; ``daily_bars`` must hold one bar per (symbol, trade_date)."""
    latest = daily_bars.groupBy("symbol").agg(
        F.max_by("close", "trade_date").alias("last_price"),
        F.max_by("prev_close", "trade_date").alias("prev_close"),
    )
    u = listings.where(~F.col("symbol").startswith("688")).join(latest, "symbol", "left")
    return u.select("symbol", "name", "exchange", "last_price", "prev_close")


def missing_daily_bars(listings: DataFrame, daily_bars: DataFrame, calendar: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """(symbol, trade_date) pairs of listed symbols and trading days in range
    that the daily store lacks."""
    latest = calendar.agg(F.max("trade_date").alias("hi"))
    lo = F.lit(as_date(date_from)) if date_from is not None else F.col("hi")
    hi = F.lit(as_date(date_to)) if date_to is not None else F.col("hi")
    days = calendar.crossJoin(F.broadcast(latest)).where((F.col("trade_date") >= lo) & (F.col("trade_date") <= hi))
    wanted = listings.select("symbol").distinct().crossJoin(F.broadcast(days.select("trade_date")))
    have = daily_bars.select("symbol", "trade_date")
    return wanted.join(have, ["symbol", "trade_date"], "left_anti")
