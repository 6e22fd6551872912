"""End-of-day screens over daily bars, for every date at once.

A screen is a filter over the symbol's own history, read through trading-day
offsets (``at_offset``) that share one window specification, so Spark sorts
each symbol's bars once for all screens.  Comparisons use the exact decimal
amplitude ``amp_x`` and change ``chg_x``; a missing bar on a required day
yields NULL and fails the screen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, dec, pct, ratio, round_away
from tickweave.operators.daily import by_symbol, at_offset

SCREEN_COLS = ("open", "high", "low", "close", "prev_close", "amp_x", "chg_x")


def _not_prefix(prefix: str) -> Column:
    return ~F.col("symbol").startswith(prefix)


def with_history(base: DataFrame, offsets) -> DataFrame:
    """Adds struct column ``d{k}`` per offset k (negative looks ahead)."""
    cols = {f"d{k}" if k >= 0 else f"n{-k}": at_offset(k, *SCREEN_COLS) for k in offsets}
    return base.withColumns(cols)


def rising_condition() -> Column:
    def up(p: str) -> Column:
        return F.col(p + "close") > F.col(p + "open")

    return (
        up("")
        & up("d1.")
        & up("d2.")
        & (F.col("amp_x") > 4)
        & (F.col("high") > 2)
        & (F.col("d1.amp_x") > 3)
        & (F.col("d2.amp_x") > 4)
        & (F.col("d2.chg_x") < 8)
        & _not_prefix("68")
    )


def three_rising_days(base: DataFrame) -> DataFrame:
    return with_history(base, (1, 2)).where(rising_condition()).select("symbol", "trade_date")


def strong_gainers(base: DataFrame, min_pct: str = "9") -> DataFrame:
    return base.where((F.col("chg_x") > dec(min_pct)) & _not_prefix("68")).select(
        "symbol", "trade_date", as_double(F.col("chg_x")).alias("pct_change")
    )


# Longest streak reported; longer runs count as this many days.
STREAK_CAP = 20


def limit_up_streaks(base: DataFrame, cap: int = STREAK_CAP, min_pct: str = "9") -> DataFrame:
    """Run length of consecutive strong days ending on each strong day.

    Gaps and islands: among strong days, day_idx minus the row number is
    constant along a run of consecutive trading days.
    """
    strong = base.where((F.col("chg_x") > dec(min_pct)) & _not_prefix("688"))
    rn = F.row_number().over(by_symbol())
    s = strong.withColumn("island", F.col("day_idx") - rn)
    run = F.row_number().over(Window.partitionBy("symbol", "island").orderBy("day_idx"))
    return s.select("symbol", "trade_date", F.least(run, F.lit(cap)).cast("int").alias("streak"))


def two_day_pullback(base: DataFrame) -> DataFrame:
    return with_history(base, (1,)).where(pullback_condition()).select("symbol", "trade_date", as_double(round_away(pullback())).alias("score"))


def pullback() -> Column:
    return pct(F.col("d1.high") - F.col("close"), F.col("prev_close"))


def pullback_condition() -> Column:
    return (F.col("chg_x") > dec(-18)) & (pullback() > dec(10)) & _not_prefix("68")


def doji_condition() -> Column:
    P = F.col("prev_close")
    return (pct(F.col("high") - F.col("low"), P) > dec(6)) & (F.abs(pct(F.col("close") - F.col("open"), P)) < dec(2))


def doji_screen(base: DataFrame) -> DataFrame:
    return base.where(doji_condition() & _not_prefix("68")).select("symbol", "trade_date")


def high12() -> Column:
    return F.max("high").over(by_symbol().rangeBetween(-11, 0))


def retracement_condition() -> Column:
    floor = F.when(F.col("symbol").startswith("30"), dec(-13)).otherwise(dec("-9.5"))
    return (
        (ratio(F.col("low"), F.col("high12")) < dec("0.76"))
        & (F.col("high") > 2)
        & (F.col("chg_x") > floor)
        & _not_prefix("68")
    )


def deep_retracement(base: DataFrame) -> DataFrame:
    return base.withColumn("high12", high12()).where(retracement_condition()).select(
        "symbol", "trade_date", as_double(round_away(ratio(F.col("close"), F.col("high12")))).alias("score")
    )


def steady_trend(base: DataFrame, offsets=(1, 2, 4)) -> DataFrame:
    h = with_history(base, offsets)
    cond = F.col("chg_x") > dec(-1)
    for k in offsets:
        cond = cond & (F.col(f"d{k}.chg_x") > dec(-2)) & (F.col(f"d{k}.amp_x") >= dec(3))
    return h.where(cond).select("symbol", "trade_date")


def pullback_then_hold(base: DataFrame, offsets=(1, 2, 4)) -> DataFrame:
    h = with_history(base, offsets)
    first, *rest = offsets
    cond = (F.col("chg_x") > dec(-1)) & (F.col(f"d{first}.chg_x") > dec(-5)) & (F.col(f"d{first}.chg_x") < dec(-1))
    for k in rest:
        cond = cond & (F.col(f"d{k}.chg_x") > dec(-8)) & (F.col(f"d{k}.chg_x") < dec(-2))
    for k in offsets:
        cond = cond & (F.col(f"d{k}.amp_x") >= dec(4))
    return h.where(cond).select("symbol", "trade_date")


def _anchor_close(base: DataFrame, anchor_date) -> DataFrame:
    """The symbol's previous close on the anchor date (default: first trading day)."""
    if anchor_date is None:
        anchor = base.where(F.col("day_idx") == 1)
    else:
        from tickweave.operators.calendar import as_date

        anchor = base.where(F.col("trade_date") == F.lit(as_date(anchor_date)))
    return anchor.where(F.col("prev_close") != 0).select("symbol", F.col("prev_close").alias("anchor_p"))


def weak_to_strong_core(base: DataFrame, anchor_date=None, min_retrace=None) -> DataFrame:
    h = with_history(base, (1, 2, 3)).join(_anchor_close(base, anchor_date), "symbol")
    P = F.col("prev_close")
    retrace = pct(P - F.col("anchor_p"), F.col("anchor_p"))
    cond = (
        (F.col("chg_x") > dec(-2))
        & (F.col("d1.chg_x") > dec(-3))
        & (F.col("d2.chg_x") > dec(-4))
        & (F.col("d3.chg_x") > dec(-5))
        & (F.col("d1.amp_x") >= dec(3))
        & (F.col("d2.amp_x") >= dec(3))
        & (F.col("d3.amp_x") >= dec(3))
        & (retrace < dec(-20))
    )
    if min_retrace is not None:
        cond = cond & (retrace >= dec(min_retrace))
    gap = pct(F.col("open") - P, P)
    return h.where(cond).select(
        "symbol",
        "trade_date",
        "day_idx",
        "chg_x",
        retrace.alias("retrace_x"),
        gap.alias("gap_x"),
    )


def weak_to_strong(base: DataFrame, anchor_date=None, min_retrace=None) -> DataFrame:
    w = weak_to_strong_core(base, anchor_date, min_retrace)
    return w.select(
        "symbol",
        "trade_date",
        as_double(F.col("retrace_x")).alias("retrace"),
        as_double(F.col("gap_x")).alias("gap"),
        as_double(F.col("chg_x") - F.col("gap_x")).alias("body"),
    )


def weak_to_strong_followup(base: DataFrame, anchor_date=None, min_retrace=None) -> DataFrame:
    picks = weak_to_strong_core(base, anchor_date, min_retrace)
    nxt = base.select(
        "symbol",
        (F.col("day_idx") - 1).alias("day_idx"),
        F.col("open").alias("n_open"),
        F.col("prev_close").alias("n_p"),
        F.col("chg_x").alias("n_chg"),
    ).where(F.col("n_p") != 0)
    j = picks.join(nxt, ["symbol", "day_idx"])
    return j.select(
        "symbol",
        "trade_date",
        as_double(F.col("retrace_x")).alias("retrace"),
        as_double(F.col("chg_x")).alias("pct_change"),
        as_double(pct(F.col("n_open") - F.col("n_p"), F.col("n_p"))).alias("next_open_pct"),
        as_double(F.col("n_chg")).alias("next_close_pct"),
    )


def watchlist_doji(base: DataFrame, watchlist: DataFrame, prefix: str = "300") -> DataFrame:
    watched = watchlist.select("symbol").distinct()
    d = base.where(doji_condition() & F.col("symbol").startswith(prefix))
    return d.join(watched, "symbol", "left_semi").select("symbol", "trade_date")


def all_screens(base: DataFrame, min_pct: str = "9") -> DataFrame:
    """Screens 1 to 6 as one (symbol, trade_date, screen, score) table, with the
    change of the next trading day (``next_chg``).

    One pass over each symbol's history: every bar yields the screens it passes.
    A strong day's streak goes back to the last day that was not strong or had no bar.
    """
    strong = F.coalesce(F.col("chg_x") > dec(min_pct), F.lit(False))
    h = with_history(base, (1, 2)).withColumns(
        {
            "high12": high12(),
            "next_chg": at_offset(-1, "chg_x")["chg_x"],
            "broken": F.when(~strong, F.col("day_idx")).when(F.coalesce(F.lag("day_idx").over(by_symbol()), F.lit(0)) != F.col("day_idx") - 1, F.col("day_idx") - 1),
        }
    )
    since = F.max("broken").over(by_symbol().rowsBetween(Window.unboundedPreceding, 0))
    h = h.withColumn("streak", F.least(F.col("day_idx") - F.coalesce(since, F.lit(0)), F.lit(STREAK_CAP)))

    def passed(screen: int, condition: Column, score: Column | None = None) -> Column:
        value = F.lit(None) if score is None else score
        return F.when(condition, F.struct(F.lit(screen).alias("screen"), value.cast("double").alias("score")))

    screens = F.array(
        passed(1, rising_condition()),
        passed(2, strong & _not_prefix("68")),
        passed(3, strong & _not_prefix("688"), F.col("streak")),
        passed(4, pullback_condition(), as_double(round_away(pullback()))),
        passed(5, doji_condition() & _not_prefix("68")),
        passed(6, retracement_condition(), as_double(round_away(ratio(F.col("close"), F.col("high12"))))),
    )
    picks = h.select("symbol", "trade_date", "next_chg", F.explode(F.array_compact(screens)).alias("s"))
    return picks.select("symbol", "trade_date", F.col("s.screen").alias("screen"), F.col("s.score").alias("score"), "next_chg")


# Trading days of history the screens read before their date: the longest
# reach is the streak cap, which includes the date itself, or the 12-day high.
SCREEN_LOOKBACK = max(STREAK_CAP - 1, 12)


def end_of_day_screens(base: DataFrame, listings: DataFrame, on_day: DataFrame) -> DataFrame:
    """Screens of one date (``on_day``: one-row frame with on_date, on_idx) with names.

    The bars are cut to the lookback before the history windows run, so one
    night's run reads a few weeks of bars, not the whole history.
    """
    day = F.broadcast(on_day.select("on_date", "on_idx"))
    recent = base.join(
        day, (F.col("day_idx") <= F.col("on_idx")) & (F.col("day_idx") >= F.col("on_idx") - SCREEN_LOOKBACK)
    ).drop("on_date", "on_idx")
    picks = all_screens(recent).join(day, F.col("trade_date") == F.col("on_date"))
    names = listings.select("symbol", "name")
    return picks.join(names, "symbol", "left").select("symbol", "trade_date", "screen", "name", "score")


def screen_counts(picks: DataFrame) -> DataFrame:
    return picks.groupBy("screen").agg(F.count(F.lit(1)).alias("picks"))
