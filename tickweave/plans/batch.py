"""Batch jobs: one function per job, taking (spark, base_dir, **parameters)
and returning a lazy DataFrame over the whole tables in ``base_dir``.

Each job wires the operators of ``tickweave.operators`` through a ``Market``
so that shared inputs (clean bars, daily metrics, forecasts) are built once
per plan.  Nothing is collected; callers decide whether to write, count or
show the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.exprs import clock, parse_clock
from tickweave.operators import backtest as bt_ops
from tickweave.operators import bars as bars_ops
from tickweave.operators import calendar as cal_ops
from tickweave.operators import daily as daily_ops
from tickweave.operators import evaluation as eval_ops
from tickweave.operators import features as feat_ops
from tickweave.operators import forecast as fc_ops
from tickweave.operators import screens as scr_ops
from tickweave.operators import sessions as ses_ops
from tickweave.operators import signals as sig_ops
from tickweave.operators import summaries as sum_ops
from tickweave.operators import universe as uni_ops
from tickweave.operators import watchlist as wl_ops
from tickweave.operators.profiles import LIVE, PROFILES
from tickweave.plans.market import Market
from tickweave.sources import payloads as pay_ops


def _profile(profile):
    return PROFILES[profile] if isinstance(profile, str) else profile


# ------------------------------------------------------------------ calendar
def build_trade_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return Market(spark, base_dir).calendar


def recent_trading_days(spark: SparkSession, base_dir: str, as_of=None, n: int = 12) -> DataFrame:
    return cal_ops.recent_trading_days(Market(spark, base_dir).calendar, as_of, n)


def flag_trading_days(spark: SparkSession, base_dir: str, date_from=None, date_to=None) -> DataFrame:
    return cal_ops.flag_trading_days(Market(spark, base_dir).calendar, date_from, date_to)


# ------------------------------------------------------------------ universe
def qualified_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return uni_ops.qualified_symbols(Market(spark, base_dir).data.listings)


def discover_listings(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    m = Market(spark, base_dir)
    return uni_ops.discover_listings(uni_ops.candidate_symbols(spark), m.data.daily_bars, m.data.listings, m.on_day(on))


def replay_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return uni_ops.replay_universe(m.data.listings, daily_ops.dedupe_daily(m.data.daily_bars))


def missing_daily_bars(spark: SparkSession, base_dir: str, date_from=None, date_to=None) -> DataFrame:
    m = Market(spark, base_dir)
    return uni_ops.missing_daily_bars(m.data.listings, m.data.daily_bars, m.calendar, date_from, date_to)


# ------------------------------------------------------------------ daily
def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_metrics(Market(spark, base_dir).daily)


def price_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.price_limits(Market(spark, base_dir).data.daily_bars)


def rolling_high_12(spark: SparkSession, base_dir: str) -> DataFrame:
    return Market(spark, base_dir).rolling


def activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Market(spark, base_dir).activity


def adjusted_daily_bars(spark: SparkSession, base_dir: str, ref=None) -> DataFrame:
    """Daily prices up to ``ref`` (default: the latest trading day), made comparable across splits and dividends."""
    m = Market(spark, base_dir)
    return daily_ops.adjusted_bars(m.daily, m.on_day(ref))


# ------------------------------------------------------------------ minute bars
def clean_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars_ops.clean_view(Market(spark, base_dir).bars)


def minute_bar_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars_ops.minute_bar_audit(Market(spark, base_dir).data.minute_bars)


def session_open_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return Market(spark, base_dir).session_open


def close_sessions(spark: SparkSession, base_dir: str, close_time: str = "14:59") -> DataFrame:
    return Market(spark, base_dir).closes(close_time)


def minute_bar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat_ops.features_view(Market(spark, base_dir).features)


def move_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat_ops.move_events_view(Market(spark, base_dir).events)


# ------------------------------------------------------------------ forecasts
def opening_range(spark: SparkSession, base_dir: str, profile=LIVE) -> DataFrame:
    return fc_ops.opening_range_view(Market(spark, base_dir).opening(_profile(profile)))


def predicted_amplitude(spark: SparkSession, base_dir: str, profile=LIVE) -> DataFrame:
    return fc_ops.predicted_amplitude_view(Market(spark, base_dir).predicted(_profile(profile)))


def forecast_sessions(spark: SparkSession, base_dir: str, profile=LIVE) -> DataFrame:
    return fc_ops.forecast_view(Market(spark, base_dir).forecast(_profile(profile)))


def correct_forecasts(spark: SparkSession, base_dir: str, profile=LIVE) -> DataFrame:
    return fc_ops.correct_view(Market(spark, base_dir).correction(_profile(profile)))


def recalibrate_forecasts(spark: SparkSession, base_dir: str, profile=LIVE) -> DataFrame:
    m = Market(spark, base_dir)
    p = _profile(profile)
    current = fc_ops.current_forecast(m.forecast(p), m.correction(p))
    return fc_ops.recalibrate_view(fc_ops.recalibrate_core(current, m.first_hour(LIVE)))


def session_record_merge(spark: SparkSession, base_dir: str, profile=LIVE) -> DataFrame:
    return fc_ops.session_record_view(Market(spark, base_dir).record(_profile(profile)))


def locked_open_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Openings locked at the upper limit, forecast as rising, with whether the lock held."""
    return bt_ops.locked_open_forecasts(bt_ops.session_days(Market(spark, base_dir).bars))


def restate_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session records that late or revised bars have changed since the evening of their day.

    A session without a late bar keeps its record, so only the others are computed,
    once with the bars of that evening and once with all.
    """
    m = Market(spark, base_dir)
    rows = m.data.minute_bars
    dated = rows.withColumn("trade_date", F.to_date("ts"))
    on_time = F.to_date("received_at") <= F.col("trade_date")
    touched = dated.where(~on_time).select("symbol", "trade_date").distinct()
    affected = dated.join(touched, ["symbol", "trade_date"], "left_semi")

    def records(part: DataFrame) -> DataFrame:
        # The join has dealt the rows out by session.
        bars = bars_ops.clean_minute_bars(part, m.previous, placed=True)
        return fc_ops.session_record_view(fc_ops.session_record(ses_ops.session_summary(bars), m.bands))

    return fc_ops.restated_records(records(affected), records(affected.where(on_time)))


# ------------------------------------------------------------------ signals
def intraday_drawdown(spark: SparkSession, base_dir: str, min_pct: str = "13") -> DataFrame:
    return sig_ops.intraday_drawdown(Market(spark, base_dir).bars, min_pct)


def deep_dip(spark: SparkSession, base_dir: str, max_pct: str = "-6") -> DataFrame:
    return sig_ops.deep_dip(Market(spark, base_dir).bars, max_pct)


def held_move_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sig_ops.held_move_alerts(Market(spark, base_dir).events)


def retracement_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return sig_ops.retracement_tiers(m.bars, m.rolling)


def opening_plunge(spark: SparkSession, base_dir: str) -> DataFrame:
    return sig_ops.opening_plunge(Market(spark, base_dir).bars)


def opening_surge(spark: SparkSession, base_dir: str) -> DataFrame:
    return sig_ops.opening_surge(Market(spark, base_dir).bars)


def _weakest(m: Market, k: int = 6, until: str = "09:42") -> DataFrame:
    return sig_ops.weakest_watched(m.bars, m.data.watchlist, k, until)


def weakest_watched(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    return sig_ops.weakest_view(_weakest(Market(spark, base_dir), k))


def digests_of(m: Market, k: int = 6, until: str = "09:42") -> DataFrame:
    watched = m.data.watchlist.select("symbol").distinct()
    early = m.bars.where(clock(F.col("ts")) <= parse_clock(until)).join(watched, "symbol", "left_semi")
    feats = feat_ops.minute_features(early)
    return sig_ops.weakest_digest(_weakest(m, k, until), feats)


def weakest_digest(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    return digests_of(Market(spark, base_dir), k)


def buy_point_touches(spark: SparkSession, base_dir: str, since: str = "10:00") -> DataFrame:
    m = Market(spark, base_dir)
    return sig_ops.buy_point_touches(m.bars, m.forecast(), since)


def buy_zone_signals(spark: SparkSession, base_dir: str, after: str = "09:41", until: str | None = None) -> DataFrame:
    m = Market(spark, base_dir)
    return sig_ops.buy_zone_signals(m.bars, m.forecast(), after, until)


def signals_of(m: Market) -> DataFrame:
    return sig_ops.signal_feed(m.bars, m.rolling, m.data.watchlist, m.forecast())


def signal_union(m: Market) -> DataFrame:
    """The individual signal jobs' outputs unioned; ``signal_feed`` equals it."""
    return sig_ops.union_of_signals(
        sig_ops.intraday_drawdown(m.bars),
        sig_ops.deep_dip(m.bars),
        sig_ops.held_move_alerts(m.events),
        sig_ops.retracement_tiers(m.bars, m.rolling),
        sig_ops.opening_plunge(m.bars),
        sig_ops.opening_surge(m.bars),
        sig_ops.buy_zone_signals(m.bars, m.forecast()),
    )


def signal_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return signals_of(Market(spark, base_dir))


def alerts_of(m: Market) -> DataFrame:
    held = sig_ops.held_move_alerts(m.events).select("symbol", "ts")
    plunge = sig_ops.opening_plunge(m.bars).where(F.col("alert")).select("symbol", "ts")
    return held.unionByName(plunge)


def route_alerts(spark: SparkSession, base_dir: str, hours_only: bool = False, first_only: bool = False) -> DataFrame:
    m = Market(spark, base_dir)
    return sig_ops.route_alerts(alerts_of(m), m.data.recipients, m.data.listings, hours_only, first_only)


def route_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return sig_ops.route_digests(digests_of(m), m.data.recipients)


# ------------------------------------------------------------------ screens
def three_rising_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return scr_ops.three_rising_days(Market(spark, base_dir).daily)


def strong_gainers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scr_ops.strong_gainers(Market(spark, base_dir).daily)


def limit_up_streaks(spark: SparkSession, base_dir: str, cap: int = 20) -> DataFrame:
    return scr_ops.limit_up_streaks(Market(spark, base_dir).daily, cap)


def two_day_pullback(spark: SparkSession, base_dir: str) -> DataFrame:
    return scr_ops.two_day_pullback(Market(spark, base_dir).daily)


def doji_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return scr_ops.doji_screen(Market(spark, base_dir).daily)


def deep_retracement(spark: SparkSession, base_dir: str) -> DataFrame:
    return scr_ops.deep_retracement(Market(spark, base_dir).daily)


def end_of_day_screens(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    m = Market(spark, base_dir)
    return scr_ops.end_of_day_screens(m.daily, m.data.listings, m.on_day(on))


def steady_trend(spark: SparkSession, base_dir: str, offsets=(1, 2, 4)) -> DataFrame:
    return scr_ops.steady_trend(Market(spark, base_dir).daily, offsets)


def pullback_then_hold(spark: SparkSession, base_dir: str, offsets=(1, 2, 4)) -> DataFrame:
    return scr_ops.pullback_then_hold(Market(spark, base_dir).daily, offsets)


def weak_to_strong(spark: SparkSession, base_dir: str, anchor_date=None, min_retrace=None) -> DataFrame:
    return scr_ops.weak_to_strong(Market(spark, base_dir).daily, anchor_date, min_retrace)


def weak_to_strong_followup(spark: SparkSession, base_dir: str, anchor_date=None, min_retrace=None) -> DataFrame:
    return scr_ops.weak_to_strong_followup(Market(spark, base_dir).daily, anchor_date, min_retrace)


def watchlist_doji(spark: SparkSession, base_dir: str, prefix: str = "300") -> DataFrame:
    m = Market(spark, base_dir)
    return scr_ops.watchlist_doji(m.daily, m.data.watchlist, prefix)


# ------------------------------------------------------------------ watchlist
def promote_gainers(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.promote_gainers(m.daily, m.data.listings, m.data.watchlist, m.on_day(on))


def promote_active(spark: SparkSession, base_dir: str, on=None, top: int = 30) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.promote_active(m.activity, m.data.listings, m.data.watchlist, m.on_day(on), top)


def add_screened_to_watchlist(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.add_screened(m.daily, m.data.listings, m.data.watchlist, m.on_day(on))


def watched_steady_matches(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.watched_steady_matches(m.daily, m.data.watchlist, m.on_day(on))


def fill_unknown_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return wl_ops.fill_unknown_names(Market(spark, base_dir).data.watchlist)


def refresh_watchlist_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.refresh_watchlist_prices(m.data.watchlist, m.closes())


def open_watch_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.open_watch_sessions(m.daily, m.calendar, m.data.watchlist)


def watchlist_evolution(spark: SparkSession, base_dir: str, top: int = 30) -> DataFrame:
    m = Market(spark, base_dir)
    return wl_ops.watchlist_evolution(m.daily, m.activity, m.data.listings, m.data.watchlist, top)


# ------------------------------------------------------------------ evaluation
def amplitude_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.amplitude_error(Market(spark, base_dir).record())


def buy_point_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.buy_point_return(Market(spark, base_dir).record())


def late_low_return(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return eval_ops.late_low_return(m.record(), m.bars)


def band_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return eval_ops.band_breaks(m.record(), m.bars)


def trend_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.trend_outcomes(Market(spark, base_dir).record())


def filled_buy_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.filled_buy_return(Market(spark, base_dir).record())


def correct_trend_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.correct_trend_return(Market(spark, base_dir).record())


def _early_exit(m: Market, at: str = "09:40") -> DataFrame:
    return eval_ops.early_exit_return(m.record(LIVE, at))


def early_exit_return(spark: SparkSession, base_dir: str, at: str = "09:40") -> DataFrame:
    return eval_ops.early_exit_view(_early_exit(Market(spark, base_dir), at))


def mean_early_exit(spark: SparkSession, base_dir: str, at: str = "09:40") -> DataFrame:
    return eval_ops.mean_early_exit(_early_exit(Market(spark, base_dir), at))


def confirmed_hit_counts(spark: SparkSession, base_dir: str, at: str = "09:40") -> DataFrame:
    return eval_ops.confirmed_hit_counts(_early_exit(Market(spark, base_dir), at))


def trend_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.trend_hit_rate(Market(spark, base_dir).record())


def running_return(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return eval_ops.running_return(m.record(), m.bars)


def replay_scorecard(spark: SparkSession, base_dir: str, date_from=None, date_to=None, profile=LIVE) -> DataFrame:
    """Forecast, correct, close and score every session: one pass over the
    bars to a record per session, then one aggregate per day."""
    m = Market(spark, base_dir)
    card = eval_ops.replay_scorecard(m.record(_profile(profile)))
    if date_from is not None:
        card = card.where(F.col("trade_date") >= F.lit(cal_ops.as_date(date_from)))
    if date_to is not None:
        card = card.where(F.col("trade_date") <= F.lit(cal_ops.as_date(date_to)))
    return card


def profile_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit rates of the three parameter profiles, from one pass over the bars."""
    m = Market(spark, base_dir)
    multi = ses_ops.multi_profile_summary(m.bars, list(PROFILES.values()))
    records = {
        name: fc_ops.session_record(ses_ops.profile_view(multi, p), m.bands, p) for name, p in PROFILES.items()
    }
    return eval_ops.profile_hit_rates(records)


def buy_fraction_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return eval_ops.buy_fraction_sweep(Market(spark, base_dir).record())


def fit_range_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return eval_ops.fit_range_coefficients(m.record(), m.data.ratio_bands)


def amplitude_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return eval_ops.amplitude_quantiles(
        ses_ops.opening_from_summary(m.summary()), ses_ops.closes_from_summary(m.summary())
    )


def screen_next_day_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return eval_ops.screen_next_day_returns(scr_ops.all_screens(m.daily))


def _backtest(m: Market) -> DataFrame:
    return bt_ops.trade_point_backtest(bt_ops.session_days(m.bars), m.bands)


def trade_point_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A trade at the forecast buy and sell points of every session that reaches them."""
    return _backtest(Market(spark, base_dir))


def strategy_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account that trading the watched symbols at their forecast points would have made, by day."""
    m = Market(spark, base_dir)
    promoted = wl_ops.watchlist_evolution(m.daily, m.activity, m.data.listings, m.data.watchlist.limit(0))
    return bt_ops.strategy_replay(_backtest(m), bt_ops.first_watched(m.data.watchlist, promoted), m.calendar)


# ------------------------------------------------------------------ summaries
def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return sum_ops.market_breadth(m.daily, scr_ops.limit_up_streaks(m.daily))


def resample_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return sum_ops.resample_bars(Market(spark, base_dir).bars)


def recalibrated_session_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return sum_ops.recalibrated_record(session_record_merge(spark, base_dir), recalibrate_forecasts(spark, base_dir))


def signal_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    signals = sig_ops.bar_signals(m.bars, m.rolling, m.data.watchlist, m.forecast())
    return sum_ops.signal_hit_rates(signals, m.bars, m.closes())


# ------------------------------------------------------------------ ingestion
def ingest_minute_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    parsed = pay_ops.parse_minute_lines(m.data.bar_payloads)
    return pay_ops.new_minute_bars(parsed, m.data.minute_bars)


def minute_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Market(spark, base_dir)
    return pay_ops.quarantine(pay_ops.parse_minute_lines(m.data.bar_payloads))


def ingest_daily_payloads(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    m = Market(spark, base_dir)
    parsed = pay_ops.parse_daily_lines(m.data.bar_payloads)
    return pay_ops.new_daily_bars(parsed, m.data.daily_bars, m.on_day(on))


def live_tick_frames(m: Market) -> dict[str, DataFrame]:
    """The live minute job's outputs: new bars of watched symbols, their
    features, move events and alerts, computed over stored plus new bars."""
    watched = m.data.watchlist.select("symbol").distinct()
    payloads = m.data.bar_payloads.join(watched, "symbol", "left_semi")
    parsed = pay_ops.parse_minute_lines(payloads)
    new = pay_ops.new_minute_bars(parsed, m.data.minute_bars)
    new_bars = new.withColumn("trade_date", F.to_date("ts"))
    touched = new_bars.select("symbol", "trade_date").distinct()
    # Only the touched sessions are read on: deliveries of a bar share its session.
    landed = m.data.minute_bars.withColumn("trade_date", F.to_date("ts")).join(touched, ["symbol", "trade_date"], "left_semi")
    stored = bars_ops.latest_deliveries(landed.select(*m.data.minute_bars.columns)).withColumn("trade_date", F.to_date("ts"))
    cols = ["symbol", "ts", "trade_date", "open", "close", "high", "low", "volume", "turnover"]
    union = stored.select(*cols).unionByName(new_bars.select(*cols))
    # The new bars have every day of the touched sessions, which the store may lack.
    bars = union.join(m.previous_of(new_bars), ["symbol", "trade_date"], "left")
    feats = feat_ops.minute_features(bars)
    new_keys = new_bars.select("symbol", "ts")
    new_feats = feats.join(new_keys, ["symbol", "ts"], "left_semi")
    events = feat_ops.move_events(new_feats, m.data.watchlist)
    return {
        "quarantine": pay_ops.quarantine(parsed),
        "new_bars": new,
        "features": new_feats,
        "events": events,
        "bars": bars,
    }


def live_minute_tick(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat_ops.features_view(live_tick_frames(Market(spark, base_dir))["features"])


def augmented_daily(m: Market, on=None) -> DataFrame:
    """Stored daily bars plus the day's bars loaded from landed payloads."""
    parsed = pay_ops.parse_daily_lines(m.data.bar_payloads)
    new = pay_ops.new_daily_bars(parsed, m.data.daily_bars, m.on_day(on))
    cols = ["symbol", "trade_date", "name", "open", "high", "low", "close", "prev_close"]
    return m.data.daily_bars.select(*cols).unionByName(new.withColumn("name", F.lit(None).cast("string")).select(*cols))


def end_of_day_run(spark: SparkSession, base_dir: str, on=None) -> DataFrame:
    """The after-close screens over the daily store augmented with the day's loaded bars."""
    m = Market(spark, base_dir)
    base = daily_ops.daily_base(augmented_daily(m, on), m.calendar)
    return scr_ops.end_of_day_screens(base, m.data.listings, m.on_day(on))
