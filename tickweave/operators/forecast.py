"""Session forecasts: opening range, predicted amplitude, price band, buy and
sell points; the 10:30 reversal check; recalibration; the merged session record.

Each stage is one conditional aggregate per (symbol, trade_date) over the bars
of its time window, so a session is read once per stage and the window filter
runs before any shuffle.  The coefficient bands are a configuration table of a
few rows: they travel as a single broadcast row holding a band array sorted by
band_id, and a lookup is an array filter (lowest matching band wins).

Internal frames keep exact decimals (suffix ``_x``) so that later comparisons
against buy points and bands stay exact; the public views report DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, clock, dec, parse_clock, pct, price_limits, round_even
from tickweave.operators.bars import priced
from tickweave.operators.profiles import LIVE, Profile

SESSION_KEYS = ["symbol", "trade_date"]
OPENING_AGG_NAMES = ["prev_close", "open", "first_bars", "hk", "lk", "up_bars", "window_bars"]
HOUR_COLUMNS = ["ha", "la", "hb", "lb", "falls", "rises", "bars_a", "bars_b", "hour_high", "hour_low", "hour_bars"]
A_TYPE = "decimal(20,5)"
MOVE_TYPE = "decimal(30,9)"
POINT_TYPE = "decimal(34,11)"


# ---------------------------------------------------------------- bands
def band_table(ratio_bands: DataFrame) -> DataFrame:
    """One row holding every band as an array sorted by band_id."""
    band = F.struct("band_id", "kind", "min_value", "max_value", "coefficient")
    return ratio_bands.agg(F.array_sort(F.collect_list(band)).alias("bands"))


def with_bands(df: DataFrame, bands_row: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(bands_row))


def band_for(kind: str, value: Column) -> Column:
    """The lowest band_id band of ``kind`` with min <= value <= max, or NULL."""
    hits = F.filter(
        F.col("bands"),
        lambda b: (b["kind"] == F.lit(kind)) & (b["min_value"] <= value) & (value <= b["max_value"]),
    )
    return F.try_element_at(hits, F.lit(1))


def coef(kind: str, value: Column) -> Column:
    return band_for(kind, value).getField("coefficient")


def amplitude_formula(amplitude: Column, range_coef: Column, rise_coef: Column) -> Column:
    """A = 0.7 * amplitude * RANGE coefficient + 0.3 * RISE_NUM coefficient, exact."""
    return (dec("0.7") * amplitude * range_coef + dec("0.3") * rise_coef).cast(A_TYPE)


# ---------------------------------------------------------------- opening range
# Bar times are encoded with prices into one long so that "highest high at
# the latest bar" is a plain max, which Spark aggregates in a hash table.
TIME_SLOTS = 100000


def cents(c: Column) -> Column:
    return (c * dec(100)).cast("long")


def from_cents(c: Column) -> Column:
    return (c.cast("long").cast("decimal(20,0)") / dec(100)).cast("decimal(12,2)")


def extreme_keys(profile_extreme: str, in_window: Column, t: Column):
    """Aggregates (high_key, low_key) whose decoding gives the window's high
    and low and the time of the first or last bar at each."""
    slot = t.cast("long")
    high = cents(F.col("high"))
    low = cents(F.col("low"))
    if profile_extreme == "first":
        hi = F.min(F.when(in_window, -high * TIME_SLOTS + slot))
        lo = F.min(F.when(in_window, low * TIME_SLOTS + slot))
    else:
        hi = F.max(F.when(in_window, high * TIME_SLOTS + slot))
        lo = F.max(F.when(in_window, -low * TIME_SLOTS + slot))
    return hi, lo


def decode_extremes(profile_extreme: str, hk: Column, lk: Column):
    """(H, time of H, L, time of L) from the keys of ``extreme_keys``."""
    t_h = F.pmod(hk, F.lit(TIME_SLOTS))
    t_l = F.pmod(lk, F.lit(TIME_SLOTS))
    h_c = (hk - t_h) / TIME_SLOTS
    l_c = (lk - t_l) / TIME_SLOTS
    if profile_extreme == "first":
        h_c = -h_c
    else:
        l_c = -l_c
    return from_cents(h_c), t_h, from_cents(l_c), t_l


def opening_aggs(profile: Profile, t: Column) -> list[Column]:
    """Conditional aggregates of the opening window, for one session."""
    t_first = parse_clock(profile.first_bar)
    in_window = (t >= parse_clock(profile.window_start)) & (t <= parse_clock(profile.window_end))
    hi, lo = extreme_keys(profile.extreme, in_window, t)
    return [
        F.max("prev_close").alias("prev_close"),
        F.max(F.when(t == t_first, F.col("open"))).alias("open"),
        F.count(F.when(t == t_first, 1)).alias("first_bars"),
        hi.alias("hk"),
        lo.alias("lk"),
        F.count(F.when(in_window & (F.col("open") <= F.col("close")), 1)).alias("up_bars"),
        F.count(F.when(in_window, 1)).alias("window_bars"),
    ]


def opening_from_aggs(agg: DataFrame, profile: Profile = LIVE, keep=()) -> DataFrame:
    """Finish ``opening_aggs``: sessions with a first bar and a window bar,
    with H, L, amp_x (rounded half to even), up_bars, deviation and trend."""
    agg = agg.where((F.col("first_bars") > 0) & (F.col("window_bars") > 0))
    h, t_h, l, t_l = decode_extremes(profile.extreme, F.col("hk"), F.col("lk"))
    later = (t_h >= t_l) if profile.up_if_same_time else (t_h > t_l)
    P = F.col("prev_close")
    return agg.select(
        *SESSION_KEYS,
        "prev_close",
        "open",
        h.alias("high"),
        l.alias("low"),
        F.col("up_bars").cast("int").alias("up_bars"),
        F.abs(F.col("up_bars") - F.lit(profile.up_centre)).cast("int").alias("deviation"),
        F.when(later, F.lit(1)).otherwise(F.lit(-1)).alias("trend"),
        round_even(pct(h - l, P)).alias("amp_x"),
        *keep,
    )


def opening_stats(bars: DataFrame, profile: Profile = LIVE) -> DataFrame:
    """Per session with non-zero P, a first bar and a bar in the opening window.

    Only bars of the window reach the shuffle: the time filter is pushed
    below delivery resolution to the scan side.
    """
    t = clock(F.col("ts"))
    in_window = (t >= parse_clock(profile.window_start)) & (t <= parse_clock(profile.window_end))
    window_bars = priced(bars).where(in_window | (t == parse_clock(profile.first_bar)))
    return opening_from_aggs(window_bars.groupBy(*SESSION_KEYS).agg(*opening_aggs(profile, t)), profile)


def opening_range_view(stats: DataFrame) -> DataFrame:
    return stats.select(
        *SESSION_KEYS,
        "prev_close",
        "high",
        "low",
        as_double(F.col("amp_x")).alias("amplitude"),
        "up_bars",
        "deviation",
        "trend",
    )


def predicted_amplitude(stats: DataFrame, bands_row: DataFrame) -> DataFrame:
    """Adds range_band (id), range_coef, rise_coef and a_x (NULL when a
    coefficient is missing)."""
    j = with_bands(stats, bands_row)
    range_band = band_for("RANGE", F.col("amp_x"))
    rise_band = band_for("RISE_NUM", F.col("deviation"))
    j = j.withColumns(
        {
            "range_band": range_band.getField("band_id"),
            "range_coef": range_band.getField("coefficient"),
            "rise_coef": rise_band.getField("coefficient"),
        }
    )
    return j.drop("bands").withColumn(
        "a_x", amplitude_formula(F.col("amp_x"), F.col("range_coef"), F.col("rise_coef"))
    )


def predicted_amplitude_view(pred: DataFrame) -> DataFrame:
    return pred.select(
        *SESSION_KEYS,
        as_double(F.col("range_coef")).alias("range_coef"),
        as_double(F.col("rise_coef")).alias("rise_coef"),
        as_double(F.col("a_x")).alias("pred_amplitude"),
    )


# ---------------------------------------------------------------- band and points
def price_band(P: Column, H: Column, L: Column, trend: Column, A: Column, up_lim: Column, down_lim: Column):
    """Predicted band from the session extremes.

    Up: [L, min(L + P*A/100, up limit)]; down: [max(H - P*A/100, down limit), H].
    Returns (pred_low, pred_high, clamped) as exact decimals.
    """
    move = (P * A / dec(100)).cast(MOVE_TYPE)
    raw_high = L + move
    raw_low = H - move
    up = trend == 1
    pred_low = F.when(up, L.cast(MOVE_TYPE)).otherwise(F.greatest(raw_low, down_lim.cast(MOVE_TYPE)))
    pred_high = F.when(up, F.least(raw_high, up_lim.cast(MOVE_TYPE))).otherwise(H.cast(MOVE_TYPE))
    clamped = F.when(up, raw_high > up_lim).otherwise(raw_low < down_lim)
    return pred_low, pred_high, clamped


def trade_points(trend: Column, H: Column, L: Column, span: Column, up_f, down_f):
    """Buy and sell points: up from L by a fraction of the span, down from H."""
    up = trend == 1
    buy = F.when(up, L + up_f[0] * span).otherwise(H - down_f[0] * span)
    sell = F.when(up, L + up_f[1] * span).otherwise(H - down_f[1] * span)
    return buy.cast(POINT_TYPE), sell.cast(POINT_TYPE)


def _fractions(pair) -> tuple:
    return dec(pair[0]), dec(pair[1])


def forecast_core(pred: DataFrame, profile: Profile = LIVE, keep=()) -> DataFrame:
    """Band, final amplitude and trade points for every predicted session.

    When a limit binds, A becomes the clamped band's width in percent of P, and
    the wide-band fractions apply when that final A >= the profile's threshold.
    A NULL A leaves every later column NULL.
    """
    P, H, L, A, trend = (F.col(c) for c in ("prev_close", "high", "low", "a_x", "trend"))
    up_lim, down_lim = price_limits(F.col("symbol"), P, profile.board_limits)
    pred_low, pred_high, clamped = price_band(P, H, L, trend, A, up_lim, down_lim)
    df = pred.withColumns({"pl_x": pred_low, "ph_x": pred_high, "clamped": clamped})
    span = F.col("ph_x") - F.col("pl_x")
    wide_level = dec(profile.wide_amplitude)
    wide = F.when(F.col("clamped"), span * dec(100) >= wide_level * P).otherwise(A >= wide_level)
    up_normal, up_wide = (_fractions(p) for p in profile.up_fractions)
    down_normal, down_wide = (_fractions(p) for p in profile.down_fractions)
    up_f = (F.when(wide, up_wide[0]).otherwise(up_normal[0]), F.when(wide, up_wide[1]).otherwise(up_normal[1]))
    down_f = (
        F.when(wide, down_wide[0]).otherwise(down_normal[0]),
        F.when(wide, down_wide[1]).otherwise(down_normal[1]),
    )
    buy, sell = trade_points(trend, H, L, span, up_f, down_f)
    final_a = F.when(F.col("clamped"), pct(span, P)).otherwise(A)
    has_a = A.isNotNull()
    return df.select(
        *SESSION_KEYS,
        "prev_close",
        "open",
        "high",
        "low",
        "trend",
        "amp_x",
        "deviation",
        F.when(has_a, final_a).alias("a_x"),
        F.when(has_a, F.col("pl_x")).alias("pl_x"),
        F.when(has_a, F.col("ph_x")).alias("ph_x"),
        F.when(has_a, buy).alias("buy_x"),
        F.when(has_a, sell).alias("sell_x"),
        *keep,
    )


FORECAST_POINTS = ["a_x", "pl_x", "ph_x", "buy_x", "sell_x"]
POINT_NAMES = {
    "a_x": "pred_amplitude",
    "pl_x": "pred_low",
    "ph_x": "pred_high",
    "buy_x": "buy_point",
    "sell_x": "sell_point",
}


def points_as_double() -> list[Column]:
    return [as_double(F.col(c)).alias(POINT_NAMES[c]) for c in FORECAST_POINTS]


def forecast_view(core: DataFrame) -> DataFrame:
    return core.select(
        *SESSION_KEYS,
        "prev_close",
        "open",
        "trend",
        as_double(F.col("amp_x")).alias("amplitude"),
        "deviation",
        *points_as_double(),
    )


# ---------------------------------------------------------------- first hour
def first_hour_aggs(profile: Profile, t: Column) -> list[Column]:
    """Extremes of the two reversal windows, falling and rising bar counts of
    the second, and extremes over their union."""
    a0, a1 = (parse_clock(x) for x in profile.window_a)
    b0, b1 = (parse_clock(x) for x in profile.window_b)
    in_a = (t >= a0) & (t <= a1)
    in_b = (t >= b0) & (t <= b1)
    in_hour = (t >= min(a0, b0)) & (t <= max(a1, b1))
    return [
        F.max(F.when(in_a, F.col("high"))).alias("ha"),
        F.min(F.when(in_a, F.col("low"))).alias("la"),
        F.max(F.when(in_b, F.col("high"))).alias("hb"),
        F.min(F.when(in_b, F.col("low"))).alias("lb"),
        F.count(F.when(in_b & (F.col("close") <= F.col("open")), 1)).alias("falls"),
        F.count(F.when(in_b & (F.col("close") >= F.col("open")), 1)).alias("rises"),
        F.count(F.when(in_a, 1)).alias("bars_a"),
        F.count(F.when(in_b, 1)).alias("bars_b"),
        F.max(F.when(in_hour, F.col("high"))).alias("hour_high"),
        F.min(F.when(in_hour, F.col("low"))).alias("hour_low"),
        F.count(F.when(in_hour, 1)).alias("hour_bars"),
    ]


def first_hour_stats(bars: DataFrame, profile: Profile = LIVE) -> DataFrame:
    """Per priced session with bars in the first hour: ``first_hour_aggs``."""
    t = clock(F.col("ts"))
    a0, a1 = (parse_clock(x) for x in profile.window_a)
    b0, b1 = (parse_clock(x) for x in profile.window_b)
    hour_bars = priced(bars).where((t >= min(a0, b0)) & (t <= max(a1, b1)))
    return hour_bars.groupBy(*SESSION_KEYS).agg(F.max("prev_close").alias("prev_close"), *first_hour_aggs(profile, t))


def correction_columns(df: DataFrame, bands_row: DataFrame, profile: Profile = LIVE) -> DataFrame:
    """Adds the 10:30 check to forecast rows that carry the first-hour columns.

    revised is NULL when the session lacks bars in either window, 1 when the
    trend flips and 0 otherwise; ``c_*`` columns hold the corrected trend and
    points (the forecast's own where nothing flipped).  Flipped sessions are
    repriced over the first hour with 10 % limits and the reprice fractions.
    """
    ha, la, hb, lb = (F.col(c) for c in ("ha", "la", "hb", "lb"))
    falls, rises, trend = F.col("falls"), F.col("rises"), F.col("trend")
    n = F.lit(profile.reversal_count)
    if profile.reversal_rule == "single":
        to_down = (trend == 1) & (hb <= ha) & ((lb <= la) | (falls >= n))
        to_up = (trend == -1) & (lb >= la) & ((hb >= ha) | (rises >= n))
    else:
        to_down = (trend == 1) & (lb <= la) & ((hb < ha) | (falls >= n))
        to_up = (trend == -1) & (hb >= ha) & ((lb <= la) | (rises >= n))
    eligible = (F.col("bars_a") > 0) & (F.col("bars_b") > 0)
    P, H, L = F.col("prev_close"), F.col("hour_high"), F.col("hour_low")
    j = with_bands(df, bands_row).withColumns(
        {
            "flipped": F.coalesce(eligible & (to_down | to_up), F.lit(False)),
            "new_trend": F.when(to_down, F.lit(-1)).when(to_up, F.lit(1)).otherwise(trend),
            "amp2": round_even(pct(H - L, P)),
            "eligible": F.coalesce(eligible, F.lit(False)),
        }
    )
    count = F.when(F.col("new_trend") == -1, falls).otherwise(rises)
    a2 = amplitude_formula(F.col("amp2"), coef("RANGE", F.col("amp2")), coef("RISE_NUM", count))
    trend2 = F.col("new_trend")
    if profile.reprice_flat_up:
        flat = H == L
        a2 = F.when(flat, dec(0).cast(A_TYPE)).otherwise(a2)
        trend2 = F.when(flat, F.lit(1)).otherwise(trend2)
    j = j.withColumns({"a2": a2, "trend2": trend2}).drop("bands")
    up_lim, down_lim = price_limits(F.col("symbol"), P, board_rules=False)
    pl2, ph2, clamped2 = price_band(P, H, L, F.col("trend2"), F.col("a2"), up_lim, down_lim)
    j = j.withColumns({"pl2": pl2, "ph2": ph2, "clamped2": clamped2})
    span2 = F.col("ph2") - F.col("pl2")
    buy2, sell2 = trade_points(
        F.col("trend2"), H, L, span2, _fractions(profile.reprice_up), _fractions(profile.reprice_down)
    )
    has_a2 = F.col("a2").isNotNull()
    a2_final = F.when(F.col("clamped2"), pct(span2, P)).otherwise(F.col("a2"))
    flipped = F.col("flipped")

    def pick(new: Column, old: str) -> Column:
        return F.when(flipped, F.when(has_a2, new)).otherwise(F.col(old))

    out = j.withColumns(
        {
            "c_trend": F.when(flipped, F.col("trend2")).otherwise(trend),
            "revised": F.when(F.col("eligible"), F.when(flipped, F.lit(1)).otherwise(F.lit(0))),
            "c_a_x": pick(a2_final, "a_x"),
            "c_pl_x": pick(F.col("pl2"), "pl_x"),
            "c_ph_x": pick(F.col("ph2"), "ph_x"),
            "c_buy_x": pick(buy2, "buy_x"),
            "c_sell_x": pick(sell2, "sell_x"),
        }
    )
    return out.drop("flipped", "new_trend", "amp2", "eligible", "a2", "trend2", "pl2", "ph2", "clamped2")


def correct_core(
    core: DataFrame, hour: DataFrame, bands_row: DataFrame, profile: Profile = LIVE
) -> DataFrame:
    """The 10:30 check for forecast sessions with bars in both windows."""
    hour = hour.select(*SESSION_KEYS, *HOUR_COLUMNS)
    j = correction_columns(core.join(hour, SESSION_KEYS), bands_row, profile).where(F.col("revised").isNotNull())
    return j.select(
        *SESSION_KEYS,
        F.col("c_trend").alias("trend"),
        "revised",
        *[F.col("c_" + x).alias(x) for x in FORECAST_POINTS],
    )


def correct_view(corr: DataFrame) -> DataFrame:
    return corr.select(*SESSION_KEYS, "trend", "revised", *points_as_double()[:5])


def current_forecast(core: DataFrame, corr: DataFrame) -> DataFrame:
    """The correction's values where a correction row exists, else the forecast's."""
    c = corr.select(
        *SESSION_KEYS,
        F.col("trend").alias("c_trend"),
        F.col("revised"),
        *[F.col(x).alias("c_" + x) for x in FORECAST_POINTS],
    )
    j = core.join(c, SESSION_KEYS, "left")
    has = F.col("revised").isNotNull()
    return j.select(
        *SESSION_KEYS,
        "prev_close",
        "open",
        F.when(has, F.col("c_trend")).otherwise(F.col("trend")).alias("trend"),
        *[F.when(has, F.col("c_" + x)).otherwise(F.col(x)).alias(x) for x in FORECAST_POINTS],
    )


def recalibrate_core(current: DataFrame, hour: DataFrame) -> DataFrame:
    """Sessions whose A <= 7 lies more than 1.5 from the first hour's real
    amplitude get that hour's range as the band and new trade points."""
    j = current.join(hour.select(*SESSION_KEYS, *HOUR_COLUMNS).where(F.col("hour_bars") > 0), SESSION_KEYS)
    P, H, L = F.col("prev_close"), F.col("hour_high"), F.col("hour_low")
    amp = round_even(pct(H - L, P))
    j = j.withColumn("amp_h", amp)
    A = F.col("a_x")
    j = j.where(A.isNotNull() & (A <= dec(7)) & (F.abs(A - F.col("amp_h")) > dec("1.5")))
    span = (F.col("amp_h") * P / dec(100)).cast(MOVE_TYPE)
    up = F.col("trend") == 1
    buy = F.when(up, L + dec("0.3") * span).otherwise(H - dec("0.8") * span)
    sell = F.when(up, L + dec("0.9") * span).otherwise(H - dec("0.2") * span)
    locked = (H == L) & (pct(L - P, P) > dec(9))
    buy = F.when(locked, H).otherwise(buy).cast(POINT_TYPE)
    sell = F.when(locked, H).otherwise(sell).cast(POINT_TYPE)
    return j.select(
        *SESSION_KEYS,
        "trend",
        F.col("a_x"),
        F.col("amp_h"),
        L.cast(MOVE_TYPE).alias("pl_x"),
        H.cast(MOVE_TYPE).alias("ph_x"),
        buy.alias("buy_x"),
        sell.alias("sell_x"),
        F.lit(1).alias("revised"),
    )


def recalibrate_view(recal: DataFrame) -> DataFrame:
    return recal.select(
        *SESSION_KEYS,
        "trend",
        as_double(F.col("a_x")).alias("pred_amplitude"),
        as_double(F.col("amp_h")).alias("window_amplitude"),
        as_double(F.col("pl_x")).alias("pred_low"),
        as_double(F.col("ph_x")).alias("pred_high"),
        as_double(F.col("buy_x")).alias("buy_point"),
        as_double(F.col("sell_x")).alias("sell_point"),
        "revised",
    )


# ---------------------------------------------------------------- merged record
SUMMARY_EXTRA = [
    *HOUR_COLUMNS,
    "day_low",
    "day_high",
    "day_close",
    "close_bars",
    "at_close",
    "at_bars",
    "call_hk",
    "call_lk",
    "low_after",
]


def session_record(summary: DataFrame, bands_row: DataFrame, profile: Profile = LIVE) -> DataFrame:
    """One record per forecast session from one row of the session summary:
    the forecast, replaced by the 10:30 correction where it flipped the trend,
    and the close.  Forecast, correction and close are column projections of
    the same row, so no stage joins another.

    Besides the documented columns it carries the inputs of the scoring jobs:
    the forecast's own trend (f_trend), the range band and coefficients, the
    least low after 10:00 and the 09:40 call.
    """
    opening = opening_from_aggs(summary, profile, keep=SUMMARY_EXTRA)
    pred = predicted_amplitude(opening, bands_row)
    core = forecast_core(pred, profile, keep=[*SUMMARY_EXTRA, "range_band", "range_coef", "rise_coef"])
    j = correction_columns(core, bands_row, profile)
    use = F.col("revised") == 1
    closed = F.col("close_bars") > 0
    P = F.col("prev_close")
    call_h, call_tl = F.pmod(F.col("call_hk"), F.lit(TIME_SLOTS)), F.pmod(F.col("call_lk"), F.lit(TIME_SLOTS))
    has_call = F.col("at_bars") > 0
    return j.select(
        *SESSION_KEYS,
        "prev_close",
        "open",
        F.when(use, F.col("c_trend")).otherwise(F.col("trend")).alias("trend"),
        *[F.when(use, F.col("c_" + x)).otherwise(F.col(x)).alias(x) for x in FORECAST_POINTS],
        "revised",
        F.when(closed, F.col("day_low")).alias("low"),
        F.when(closed, F.col("day_high")).alias("high"),
        F.when(closed, F.col("day_close")).alias("close"),
        F.when(closed, as_double(round_even(pct(F.col("day_high") - F.col("day_low"), P)))).alias("real_amplitude"),
        F.col("trend").alias("f_trend"),
        "amp_x",
        "range_band",
        "range_coef",
        "rise_coef",
        "low_after",
        has_call.alias("has_call"),
        F.when(has_call, F.col("at_close")).alias("at_close"),
        F.when(has_call, F.when(call_h >= call_tl, F.lit(1)).otherwise(F.lit(0))).alias("forty_trend"),
    )


def session_record_view(rec: DataFrame) -> DataFrame:
    return rec.select(
        *SESSION_KEYS,
        "prev_close",
        "open",
        "trend",
        *points_as_double(),
        "revised",
        "low",
        "high",
        "close",
        "real_amplitude",
    )


RECORD_FORECAST = ["open", "trend", "revised", *POINT_NAMES.values()]
RECORD_OUTCOME = ["low", "high", "close", "real_amplitude"]


def restated_records(present: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``present`` session records that are new or differ from the ``stored``
    ones, with what the stored ones said and which part has changed."""
    old = stored.select(*SESSION_KEYS, F.struct(*RECORD_FORECAST, *RECORD_OUTCOME).alias("old"))

    def changed(columns: list[str]) -> Column:
        return F.exists(F.array(*[~F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in columns]), lambda x: x)

    compared = present.join(old, SESSION_KEYS, "left").withColumns(
        {
            "is_new": F.col("old").isNull(),
            "forecast_changed": changed(RECORD_FORECAST),
            "outcome_changed": changed(RECORD_OUTCOME),
        }
    )
    return compared.where("is_new OR forecast_changed OR outcome_changed").select(
        *SESSION_KEYS,
        "is_new",
        "forecast_changed",
        "outcome_changed",
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in ("buy_point", "sell_point", "close")],
        *[c for c in present.columns if c not in SESSION_KEYS],
    )
