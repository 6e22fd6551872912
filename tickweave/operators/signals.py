"""Intraday signals and alert routing.

Every signal is a filter over session-partitioned bars, at most with a
session window (running high, first bar) or an equi-join to that session's
forecast or daily history, so none adds a shuffle of the bars beyond the one
that built them.  Signals look only at bars at or before their own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, clock, dec, parse_clock, pct, pct_above, pct_below, ratio, round_away
from tickweave.operators.bars import by_session, priced, session_window

SESSION_KEYS = ["symbol", "trade_date"]


def _first_bar(bars: DataFrame, first_bar: str = "09:31") -> DataFrame:
    """Adds o1 (struct open, low, close of the session's first bar) to every bar."""
    t0 = parse_clock(first_bar)
    o1 = F.max(F.when(clock(F.col("ts")) == t0, F.struct("open", "low", "close"))).over(session_window())
    return bars.withColumn("o1", o1)


def intraday_drawdown(bars: DataFrame, min_pct: str = "13") -> DataFrame:
    """Bars whose low lies more than min_pct % of P under the session's
    highest high of strictly earlier bars."""
    prior = F.max("high").over(by_session().rowsBetween(Window.unboundedPreceding, -1))
    b = priced(bars).withColumn("prior_high", prior)
    dd = pct(F.col("prior_high") - F.col("low"), F.col("prev_close"))
    return (
        b.withColumn("dd_x", dd)
        .where(F.col("dd_x") > dec(min_pct))
        .select("symbol", "ts", "prior_high", as_double(F.col("dd_x")).alias("drawdown_pct"))
    )


def deep_dip(bars: DataFrame, max_pct: str = "-6") -> DataFrame:
    """Bars at least |max_pct| % under the previous close."""
    chg = pct(F.col("close") - F.col("prev_close"), F.col("prev_close"))
    b = priced(bars).withColumn("chg_x", chg)
    return b.where(F.col("chg_x") <= dec(max_pct)).select(
        "symbol", "ts", as_double(F.col("chg_x")).alias("pct_change")
    )


def held_move_alerts(events: DataFrame, threshold: str = "1", surge_ceiling: str = "3") -> DataFrame:
    """Held symbols: repeated surges while under +3 %, and every plunge."""
    level = dec(threshold)
    m = F.col("move_x")
    surge = (m >= level) & (F.col("surge_count") > 1) & (F.col("chg_x") < dec(surge_ceiling))
    plunge = m <= -level
    kind = F.when(surge, F.lit("surge")).when(plunge, F.lit("plunge"))
    return (
        events.where(F.col("held"))
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("symbol", "ts", "kind")
    )


def retracement_tiers(bars: DataFrame, rolling: DataFrame, first_bar: str = "09:31") -> DataFrame:
    """Bars after the first whose low has retraced to fractions of the prior
    12-day high; each tier is tested on its own."""
    h12 = rolling.select(*SESSION_KEYS, "high12_prior").where(F.col("high12_prior").isNotNull())
    b = _first_bar(bars, first_bar).where(F.col("o1").isNotNull())
    b = b.join(h12, SESSION_KEYS).where(clock(F.col("ts")) > parse_clock(first_bar))
    h = F.col("high12_prior")
    s = ratio(F.col("o1.open"), h)
    n = ratio(F.col("low"), h)
    tiers = F.array(
        F.when((s > dec("0.76")) & (n < dec("0.752")), F.lit(1)),
        F.when((s < dec("0.75")) & (n < dec("0.708")), F.lit(2)),
        F.when(n < dec("0.62"), F.lit(3)),
    )
    return (
        b.withColumns({"s_x": s, "n_x": n})
        .select("symbol", "ts", "s_x", "n_x", F.explode(F.array_compact(tiers)).alias("tier"))
        .select(
            "symbol",
            "ts",
            F.col("tier").cast("int").alias("tier"),
            as_double(F.col("n_x")).alias("low_ratio"),
            as_double(F.col("s_x")).alias("open_ratio"),
        )
    )


def _after_gainer_day(bars: DataFrame, until: str, first_bar: str) -> DataFrame:
    """Priced bars up to ``until`` of sessions with a first bar that follow a
    day whose percent change was positive."""
    b = priced(bars).where(clock(F.col("ts")) <= parse_clock(until))
    b = b.where(F.col("prev_chg_x") > 0)
    return _first_bar(b, first_bar).where(F.col("o1").isNotNull())


def opening_plunge(bars: DataFrame, until: str = "10:00", first_bar: str = "09:31") -> DataFrame:
    """Early drops of more than 3 % of P from the first bar's open after an up
    day.  When the first bar closed more than 9.5 % up, the bar is kept only if
    the rounded drop is under -4.8 %, and then it alerts."""
    b = _after_gainer_day(bars, until, first_bar)
    P = F.col("prev_close")
    drop = pct(F.col("low") - F.col("o1.open"), P)
    b = b.withColumn("drop_x", drop)
    qualifies = (
        (F.col("drop_x") < dec(-3))
        & (pct(F.col("low") - P, P) > dec(-8))
        & (F.col("o1.low") >= dec("1.5"))
    )
    near_limit = pct(F.col("o1.close") - P, P) > dec("9.5")
    rounded = round_away(F.col("drop_x"))
    keep = qualifies & (~near_limit | (rounded < dec("-4.8")))
    return b.where(keep).select(
        "symbol",
        "ts",
        as_double(rounded).alias("drop_pct"),
        near_limit.alias("alert"),
    )


def opening_surge(bars: DataFrame, until: str = "10:10", first_bar: str = "09:31") -> DataFrame:
    """Early bars holding more than 3 % of P above a modest first-bar open
    after an up day; reports the high's rise over that open."""
    b = _after_gainer_day(bars, until, first_bar)
    P, o1 = F.col("prev_close"), F.col("o1.open")
    qualifies = (
        (pct(F.col("low") - o1, P) > dec(3))
        & (round_away(pct(o1 - P, P)) < dec(3))
        & (pct(F.col("low") - P, P) > dec(-8))
        & (F.col("o1.low") >= dec("1.5"))
    )
    return b.where(qualifies).select(
        "symbol", "ts", as_double(round_away(pct(F.col("high") - o1, P))).alias("rise_pct")
    )


def weakest_watched(bars: DataFrame, watchlist: DataFrame, k: int = 6, until: str = "09:42") -> DataFrame:
    """Per bar time up to ``until``: the k watched symbols lowest against P.

    ``row_number() <= k`` over ts lets Spark insert a partial top-k before the
    shuffle, so each minute moves at most k rows per task.
    """
    watched = watchlist.select("symbol").distinct()
    b = priced(bars).where(clock(F.col("ts")) <= parse_clock(until)).join(watched, "symbol", "left_semi")
    b = b.withColumn("low_x", pct(F.col("low") - F.col("prev_close"), F.col("prev_close")))
    w = Window.partitionBy("ts").orderBy(F.col("low_x").asc(), F.col("symbol").asc())
    ranked = b.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("ts", F.col("rank").cast("int").alias("rank"), "symbol", "trade_date", "low_x")


def weakest_view(weakest: DataFrame) -> DataFrame:
    return weakest.select("ts", "rank", "symbol", as_double(F.col("low_x")).alias("low_pct"))


def weakest_digest(weakest: DataFrame, feat: DataFrame, max_symbols: int = 3) -> DataFrame:
    """Per minute: the first ``max_symbols`` weakest symbols (rank order) that
    already had a sharp move this session, concatenated without separator."""
    moved = feat.where((F.col("surge_count") > 0) | (F.col("plunge_count") > 0)).select("symbol", "ts")
    picks = weakest.join(moved, ["symbol", "ts"], "left_semi")
    agg = picks.groupBy("ts").agg(F.array_sort(F.collect_list(F.struct("rank", "symbol"))).alias("r"))
    top = F.slice(F.col("r"), 1, max_symbols)
    return agg.select(
        "ts",
        F.array_join(F.transform(top, lambda x: x["symbol"]), "").alias("digest"),
        F.size(top).cast("int").alias("symbols"),
    )


def buy_point_touches(bars: DataFrame, core: DataFrame, since: str = "10:00") -> DataFrame:
    """Sessions whose low reached the buy point from ``since`` on, with the
    first touching bar."""
    fc = core.select(*SESSION_KEYS, "trend", "buy_x").where(F.col("buy_x").isNotNull())
    b = bars.where(clock(F.col("ts")) >= parse_clock(since)).join(fc, SESSION_KEYS)
    touched = b.where(F.col("low") <= F.col("buy_x"))
    agg = touched.groupBy(*SESSION_KEYS).agg(
        F.max("trend").alias("trend"),
        F.max("buy_x").alias("buy_x"),
        F.min("ts").alias("first_touch"),
        F.min_by("low", "ts").alias("touch_low"),
    )
    return agg.select(
        *SESSION_KEYS,
        "trend",
        as_double(F.col("buy_x")).alias("buy_point"),
        "first_touch",
        "touch_low",
    )


def buy_zone_signals(bars: DataFrame, core: DataFrame, after: str = "09:41", until: str | None = None) -> DataFrame:
    """Bars after ``after`` whose low is in the buy zone: 'good' between band
    low and buy point, 'best' at or under band low."""
    fc = core.select(*SESSION_KEYS, "buy_x", "pl_x", "a_x").where(
        F.col("buy_x").isNotNull() & F.col("pl_x").isNotNull()
    )
    t = clock(F.col("ts"))
    cond = t > parse_clock(after)
    if until is not None:
        cond = cond & (t <= parse_clock(until))
    b = bars.where(cond).join(fc, SESSION_KEYS)
    low, pl, buy = F.col("low"), F.col("pl_x"), F.col("buy_x")
    zone = F.when(low <= pl, F.lit("best")).when((pl < low) & (low <= buy), F.lit("good"))
    return (
        b.withColumn("zone", zone)
        .where(F.col("zone").isNotNull())
        .select(
            "symbol",
            "ts",
            "zone",
            "low",
            as_double(buy).alias("buy_point"),
            as_double(pl).alias("pred_low"),
            as_double(F.col("a_x")).alias("pred_amplitude"),
        )
    )


def _feed(df: DataFrame, kind: Column, value: Column) -> DataFrame:
    return df.select("symbol", "ts", kind.alias("kind"), value.cast("double").alias("value"))


def union_of_signals(
    drawdown: DataFrame,
    dip: DataFrame,
    held: DataFrame,
    tiers: DataFrame,
    plunge: DataFrame,
    surge: DataFrame,
    zones: DataFrame,
) -> DataFrame:
    """The signal jobs' outputs as one (symbol, ts, kind, value, message) table."""
    parts = [
        _feed(drawdown, F.lit("drawdown"), F.col("drawdown_pct")),
        _feed(dip, F.lit("dip"), F.col("pct_change")),
        _feed(held, F.concat(F.lit("held_"), F.col("kind")), F.lit(None)),
        _feed(tiers, F.concat(F.lit("tier"), F.col("tier").cast("string")), F.col("low_ratio")),
        _feed(
            plunge,
            F.when(F.col("alert"), F.lit("plunge_alert")).otherwise(F.lit("plunge")),
            F.col("drop_pct"),
        ),
        _feed(surge, F.lit("surge"), F.col("rise_pct")),
        _feed(zones, F.concat(F.lit("buy_"), F.col("zone")), F.col("low")),
    ]
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    return feed.withColumn("message", signal_message())


def signal_message() -> Column:
    return F.concat_ws(
        " ",
        F.col("symbol"),
        F.date_format("ts", "yyyy-MM-dd HH:mm"),
        F.col("kind"),
        F.coalesce(F.format_number(F.col("value"), 4), F.lit("-")),
    )


def _signal(cond: Column, kind, value) -> Column:
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    return F.when(cond, F.struct(kind.alias("kind"), value.cast("double").alias("value")))


def bar_signals(
    bars: DataFrame,
    rolling: DataFrame,
    watchlist: DataFrame,
    core: DataFrame,
    first_bar: str = "09:31",
) -> DataFrame:
    """Every intraday signal in one pass over the session-partitioned bars:
    one row per signal, with its bar's session and close (``price``).

    One window pass adds the highest earlier high, the first bar, the minute
    move and its running counters; session-level joins add the prior 12-day
    high, the held flag and the forecast; each bar then yields its signals
    as an array that is exploded.
    """
    P = F.col("prev_close")
    t = clock(F.col("ts"))
    t0 = parse_clock(first_bar)
    w = by_session()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    avg = ((F.col("open") + F.col("close") + F.col("high") + F.col("low")) / dec(4)).cast("decimal(16,4)")
    # No P filter here: retracement tiers do not divide by P, and every
    # signal that does is NULL, hence absent, when P is NULL or 0.
    b = bars.withColumn("avg_x", avg)
    prev_avg = F.lag("avg_x").over(w)
    b = b.withColumns(
        {
            "prior_high": F.max("high").over(w.rowsBetween(Window.unboundedPreceding, -1)),
            "o1_open": F.max(F.when(t == t0, F.col("open"))).over(whole),
            "o1_low": F.max(F.when(t == t0, F.col("low"))).over(whole),
            "o1_close": F.max(F.when(t == t0, F.col("close"))).over(whole),
            "move_x": F.when(prev_avg.isNull(), pct(F.col("close") - F.col("open"), P)).otherwise(
                pct(F.col("avg_x") - prev_avg, P)
            ),
        }
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumns(
        {
            "surge_count": F.sum(F.when(F.col("move_x") >= 1, 1).otherwise(0)).over(running),
            "surge_bar": F.col("move_x") >= 1,
            "plunge_bar": F.col("move_x") <= -1,
        }
    )
    b = with_session_facts(b, rolling, watchlist, core.select(*SESSION_KEYS, "buy_x", "pl_x"))
    out = b.select("symbol", "ts", "trade_date", F.col("close").alias("price"), F.explode(signals_of_bar(first_bar)).alias("s"))
    return out.select("symbol", "ts", "trade_date", "price", F.col("s.kind").alias("kind"), F.col("s.value").alias("value"))


def signal_feed(bars: DataFrame, rolling: DataFrame, watchlist: DataFrame, core: DataFrame, first_bar: str = "09:31") -> DataFrame:
    """Same rows as ``union_of_signals`` over the individual signal jobs,
    without re-reading the bars once per signal."""
    signals = bar_signals(bars, rolling, watchlist, core, first_bar)
    return signals.select("symbol", "ts", "kind", "value").withColumn("message", signal_message())


def with_session_facts(bars: DataFrame, rolling: DataFrame, watchlist: DataFrame, points: DataFrame) -> DataFrame:
    """Bars with their session's prior 12-day high, forecast ``points`` (buy_x, pl_x) and held flag."""
    h12 = rolling.select(*SESSION_KEYS, "high12_prior")
    held = watchlist.groupBy("symbol").agg(F.coalesce(F.bool_or("held"), F.lit(False)).alias("held"))
    return bars.join(h12, SESSION_KEYS, "left").join(points, SESSION_KEYS, "left").join(held, "symbol", "left")


def signals_of_bar(first_bar: str = "09:31") -> Column:
    """The signals of a bar as an array of (kind, value).

    Reads the bar, ``prior_high``, the first bar's ``o1_`` prices, the sharp moves
    (``surge_bar``, ``plunge_bar``, ``surge_count``) and the session's facts.
    """
    P = F.col("prev_close")
    t = clock(F.col("ts"))
    t0 = parse_clock(first_bar)
    chg = pct(F.col("close") - P, P)
    dd = pct(F.col("prior_high") - F.col("low"), P)
    low = F.col("low")
    is_held = F.coalesce(F.col("held"), F.lit(False))
    repeated_surge = F.col("surge_bar") & (F.col("surge_count") > 1) & pct_below(F.col("close") - P, P, 3)
    first_ok = F.col("o1_open").isNotNull()
    h = F.col("high12_prior")
    n_ratio = ratio(low, h)
    tiers_ok = first_ok & h.isNotNull() & (t > t0)
    o1 = F.col("o1_open")
    gainer = first_ok & (F.col("prev_chg_x") > 0)
    drop = pct(F.col("low") - o1, P)
    near = pct_above(F.col("o1_close") - P, P, "9.5")
    no_crash = pct_above(low - P, P, -8)
    plunge = (
        gainer
        & (t <= parse_clock("10:00"))
        & pct_below(low - o1, P, -3)
        & no_crash
        & (F.col("o1_low") >= dec("1.5"))
        & (~near | (round_away(drop) < dec("-4.8")))
    )
    surge = (
        gainer
        & (t <= parse_clock("10:10"))
        & pct_above(low - o1, P, 3)
        & (round_away(pct(o1 - P, P)) < dec(3))
        & no_crash
        & (F.col("o1_low") >= dec("1.5"))
    )
    pl, buy = F.col("pl_x"), F.col("buy_x")
    zoned = (t > parse_clock("09:41")) & buy.isNotNull() & pl.isNotNull()
    signals = [
        _signal(pct_above(F.col("prior_high") - low, P, 13), "drawdown", dd),
        _signal(~pct_above(F.col("close") - P, P, -6), "dip", chg),
        _signal(is_held & repeated_surge, "held_surge", F.lit(None)),
        _signal(is_held & F.col("plunge_bar"), "held_plunge", F.lit(None)),
        _signal(tiers_ok & pct_above(o1, h, 76) & pct_below(low, h, "75.2"), "tier1", n_ratio),
        _signal(tiers_ok & pct_below(o1, h, 75) & pct_below(low, h, "70.8"), "tier2", n_ratio),
        _signal(tiers_ok & pct_below(low, h, 62), "tier3", n_ratio),
        _signal(plunge, F.when(near, F.lit("plunge_alert")).otherwise(F.lit("plunge")), round_away(drop)),
        _signal(surge, "surge", round_away(pct(F.col("high") - o1, P))),
        _signal(zoned & (low <= pl), "buy_best", low),
        _signal(zoned & (pl < low) & (low <= buy), "buy_good", low),
    ]
    return F.array_compact(F.array(*signals))


def alert_recipients(recipients: DataFrame, route: str) -> DataFrame:
    return recipients.where(F.col("route") == route).select("recipient").distinct()


def route_alerts(
    alerts: DataFrame,
    recipients: DataFrame,
    listings: DataFrame,
    hours_only: bool = False,
    first_only: bool = False,
) -> DataFrame:
    """One outbox row per distinct alert (symbol, ts) and 'alert' recipient,
    with the listed name.  Recipients are a small fixed list, broadcast."""
    a = alerts.select("symbol", "ts").distinct()
    if hours_only:
        a = a.where(F.hour("ts").between(9, 15))
    if first_only:
        a = a.groupBy("symbol", F.to_date("ts").alias("d")).agg(F.min("ts").alias("ts")).drop("d")
    names = listings.select("symbol", "name")
    out = a.crossJoin(F.broadcast(alert_recipients(recipients, "alert"))).join(names, "symbol", "left")
    return out.select("symbol", "name", "recipient", "ts")


def route_digests(digests: DataFrame, recipients: DataFrame) -> DataFrame:
    """Digests of 7 to 19 characters go to the digest list at minutes that are
    2 modulo 3; a single-symbol digest (6 characters) takes the alert list."""
    n = F.length("digest")
    multi = digests.where((n > 6) & (n < 20) & (F.minute("ts") % 3 == 2))
    single = digests.where(n == 6)
    a = multi.crossJoin(F.broadcast(alert_recipients(recipients, "digest"))).withColumn("route", F.lit("digest"))
    b = single.crossJoin(F.broadcast(alert_recipients(recipients, "alert"))).withColumn("route", F.lit("alert"))
    return a.unionByName(b).select("ts", "digest", "recipient", "route")
