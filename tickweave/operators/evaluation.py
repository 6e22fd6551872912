"""Forecast evaluation: returns, hit rates, scorecards and calibration.

Inputs are the merged session record (``forecast.session_record``), the clean
bars and the session open.  Per-bar questions ("did the session trade under
the buy point after 10:00?") are answered with one conditional aggregate per
session over bars already partitioned by session; daily summaries aggregate
sessions, whose number per day is bounded by the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.exprs import as_double, clock, dec, parse_clock, pct, pct_reported
from tickweave.operators.bars import priced
from tickweave.operators.forecast import SESSION_KEYS, decode_extremes, extreme_keys

FRACTION_GRID = [round(0.05 * i, 2) for i in range(1, 20)]
QUANTILE_PROBES = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def scored(record: DataFrame) -> DataFrame:
    return record.where(F.col("close").isNotNull())


def amplitude_error(record: DataFrame) -> DataFrame:
    s = scored(record).where(F.col("a_x").isNotNull() & F.col("real_amplitude").isNotNull())
    A = F.col("a_x").cast("double")
    R = F.col("real_amplitude")
    return s.select(
        *SESSION_KEYS,
        A.alias("pred_amplitude"),
        R.alias("real_amplitude"),
        F.when(A + R != 0, F.lit(10.0) * (A - R) / (A + R)).alias("error"),
    )


def buy_point_return(record: DataFrame) -> DataFrame:
    s = scored(record).where(
        (F.col("trend") == 1) & F.col("buy_x").isNotNull() & (F.col("low") < F.col("buy_x"))
    )
    B = F.col("buy_x")
    return s.select(*SESSION_KEYS, as_double(B).alias("buy_point"), pct_reported(F.col("close") - B, B).alias("ret"))



def late_low_return(record: DataFrame, bars: DataFrame, after: str = "10:00") -> DataFrame:
    s = scored(record).where(
        (F.col("trend") == 1) & F.col("buy_x").isNotNull() & (F.col("low") <= F.col("buy_x"))
    ).select(*SESSION_KEYS, F.col("low").alias("day_low"), F.col("close").alias("day_close"), "buy_x")
    b = bars.where(clock(F.col("ts")) > parse_clock(after)).select(*SESSION_KEYS, "ts", "low")
    j = b.join(s, SESSION_KEYS).where(F.col("low") == F.col("day_low"))
    B = F.col("buy_x")
    return j.select(*SESSION_KEYS, "ts", pct_reported(F.col("day_close") - B, B).alias("ret"))


def band_breaks(record: DataFrame, bars: DataFrame, after: str = "11:00") -> DataFrame:
    r = record.where(F.col("buy_x").isNotNull() & F.col("pl_x").isNotNull() & (F.col("a_x") > dec(5))).select(
        *SESSION_KEYS, "buy_x", "pl_x", "a_x"
    )
    b = bars.where(clock(F.col("ts")) > parse_clock(after)).select(*SESSION_KEYS, "ts", "low", "close")
    j = b.join(r, SESSION_KEYS).where((F.col("low") < F.col("buy_x")) & (F.col("close") < F.col("pl_x")))
    return j.select(
        "symbol",
        "ts",
        "low",
        "close",
        as_double(F.col("buy_x")).alias("buy_point"),
        as_double(F.col("pl_x")).alias("pred_low"),
        as_double(F.col("a_x")).alias("pred_amplitude"),
    )


def trend_outcomes(record: DataFrame) -> DataFrame:
    s = scored(record).where(F.col("open").isNotNull())
    return s.select(*SESSION_KEYS, "trend", (F.col("close") > F.col("open")).alias("up_day"), "open", "close")


def filled_buy_core(record: DataFrame) -> DataFrame:
    """Scored sessions that traded under the buy point after 10:00."""
    s = scored(record).where(F.col("buy_x").isNotNull() & (F.col("low_after") < F.col("buy_x")))
    return s.withColumn("ret_x", pct_reported(F.col("close") - F.col("buy_x"), F.col("prev_close")))


def filled_buy_return(record: DataFrame) -> DataFrame:
    return filled_buy_core(record).select(*SESSION_KEYS, "trend", as_double(F.col("ret_x")).alias("ret"))


def correct_trend_return(record: DataFrame) -> DataFrame:
    f = filled_buy_core(record).where(F.col("open").isNotNull())
    right = (F.col("trend") > 0) == (F.col("close") > F.col("open"))
    return f.where(right).select(*SESSION_KEYS, "trend", as_double(F.col("ret_x")).alias("ret"))


def call_aggs(t: Column, at: str = "09:40", start: str = "09:30") -> list[Column]:
    """The close of the ``at`` bar and the keys of the start..at trend call."""
    t_at = parse_clock(at)
    in_window = (t >= parse_clock(start)) & (t <= t_at)
    hi, lo = extreme_keys("last", in_window, t)
    return [
        F.max(F.when(t == t_at, F.col("close"))).alias("at_close"),
        F.count(F.when(t == t_at, 1)).alias("at_bars"),
        hi.alias("call_hk"),
        lo.alias("call_lk"),
    ]


def calls_from_aggs(agg: DataFrame) -> DataFrame:
    """Sessions with a bar at the call time, with forty_trend 1 when the last
    bar at the high is at or after the last bar at the low, else 0."""
    agg = agg.where(F.col("at_bars") > 0)
    _, t_h, _, t_l = decode_extremes("last", F.col("call_hk"), F.col("call_lk"))
    call = F.when(t_h >= t_l, F.lit(1)).otherwise(F.lit(0))
    return agg.select(*SESSION_KEYS, "at_close", call.alias("forty_trend"))


def early_call(bars: DataFrame, at: str = "09:40", start: str = "09:30") -> DataFrame:
    t = clock(F.col("ts"))
    w = priced(bars).where((t >= parse_clock(start)) & (t <= parse_clock(at)))
    return calls_from_aggs(w.groupBy(*SESSION_KEYS).agg(*call_aggs(t, at, start)))


def lows_after_aggs(t: Column, after: str = "10:00") -> list[Column]:
    return [F.min(F.when(t > parse_clock(after), F.col("low"))).alias("low_after")]


def early_exit_return(record: DataFrame) -> DataFrame:
    """Scored sessions with a bar at the call time: the gain from selling at
    that bar's close instead of the session close, with the call."""
    j = scored(record).where(F.col("has_call"))
    ret = pct(F.col("at_close") - F.col("close"), F.col("prev_close"))
    return j.select(*SESSION_KEYS, "forty_trend", as_double(ret).alias("exit_return"), "trend", "open", "close")


def early_exit_view(ex: DataFrame) -> DataFrame:
    return ex.select(*SESSION_KEYS, "forty_trend", "exit_return")


def mean_early_exit(ex: DataFrame) -> DataFrame:
    down = F.col("forty_trend") == 0
    agg = ex.groupBy("trade_date").agg(
        F.count(F.when(down, 1)).alias("sessions"),
        F.sum(F.when(down, F.col("exit_return"))).alias("total"),
    )
    return agg.select(
        "trade_date",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.when(F.col("sessions") > 0, F.col("total") / F.col("sessions")).alias("mean_exit_return"),
    )


def confirmed_hit_counts(ex: DataFrame) -> DataFrame:
    up = (F.col("forty_trend") == 1) & (F.col("trend") == 1) & (F.col("close") > F.col("open"))
    down = (F.col("forty_trend") == 0) & (F.col("trend") == -1) & (F.col("close") < F.col("open"))
    return ex.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(up, 1)).alias("up_hits"),
        F.count(F.when(down, 1)).alias("down_hits"),
    )


def trend_hit_rate(record: DataFrame) -> DataFrame:
    s = scored(record).where(F.col("open").isNotNull() & F.col("has_call"))
    up = (F.col("trend") == 1) & (F.col("close") > F.col("open"))
    down = (F.col("trend") == -1) & (F.col("close") < F.col("open"))
    agg = s.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(up, 1)).alias("up_hits"),
        F.count(F.when(down, 1)).alias("down_hits"),
    )
    return agg.withColumn("hit_rate", (F.col("up_hits") + F.col("down_hits")) / F.col("sessions"))


def running_return(record: DataFrame, bars: DataFrame, fill_from: str = "10:00", fill_to: str = "15:00") -> DataFrame:
    r = record.where(F.col("buy_x").isNotNull()).select(*SESSION_KEYS, "prev_close", "trend", "buy_x", "pl_x", "a_x")
    t = clock(F.col("ts"))
    b = bars.where(t >= parse_clock(fill_from)).select(*SESSION_KEYS, "ts", "low", "close")
    j = b.join(r, SESSION_KEYS)
    fills = (t <= parse_clock(fill_to)) & (F.col("low") < F.col("buy_x"))
    filled = F.max(fills).over(Window.partitionBy(*SESSION_KEYS))
    j = j.withColumn("filled", filled)
    out = j.where(F.col("filled") & (t > parse_clock(fill_from)) & (F.col("close") > F.col("pl_x")))
    return out.select(
        "symbol",
        "ts",
        "trend",
        as_double(F.col("buy_x")).alias("buy_point"),
        "close",
        as_double(F.col("a_x")).alias("pred_amplitude"),
        pct_reported(F.col("close") - F.col("buy_x"), F.col("prev_close")).alias("ret"),
    )


def replay_scorecard(record: DataFrame) -> DataFrame:
    """Per trading day, one aggregate over the session records: forecasts,
    flips, scored sessions, trend hits at the 09:40 call, mean absolute
    amplitude error and mean filled buy-point return."""
    closed = F.col("close").isNotNull()
    callable_ = closed & F.col("open").isNotNull() & F.col("has_call")
    up = callable_ & (F.col("trend") == 1) & (F.col("close") > F.col("open"))
    down = callable_ & (F.col("trend") == -1) & (F.col("close") < F.col("open"))
    A = F.col("a_x").cast("double")
    R = F.col("real_amplitude")
    error = F.when(closed & A.isNotNull() & R.isNotNull() & (A + R != 0), F.lit(10.0) * (A - R) / (A + R))
    filled = closed & F.col("buy_x").isNotNull() & (F.col("low_after") < F.col("buy_x"))
    ret = pct_reported(F.col("close") - F.col("buy_x"), F.col("prev_close"))
    agg = record.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count(F.when(F.col("revised") == 1, 1)).alias("flipped"),
        F.count(F.when(closed, 1)).alias("scored"),
        F.count(F.when(callable_, 1)).alias("callable"),
        F.count(F.when(up | down, 1)).alias("hit_count"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(F.when(filled, ret).cast("double")).alias("mean_filled_return"),
    )
    has = F.col("callable") > 0
    return agg.select(
        "trade_date",
        F.col("forecasts").cast("bigint").alias("forecasts"),
        F.col("flipped").cast("bigint").alias("flipped"),
        F.col("scored").cast("bigint").alias("scored"),
        F.when(has, F.col("hit_count")).cast("bigint").alias("hits"),
        F.when(has, F.col("hit_count") / F.col("callable")).alias("hit_rate"),
        "mean_abs_error",
        "mean_filled_return",
    )


def buy_fraction_sweep(record: DataFrame, grid=FRACTION_GRID) -> DataFrame:
    """For each buy fraction f of the band: sessions, fills, mean return and
    share of winning fills, over scored up-trend sessions.  Each session is
    paired with the fixed grid only, never with other sessions."""
    s = scored(record).where((F.col("trend") == 1) & F.col("pl_x").isNotNull() & F.col("ph_x").isNotNull())
    spark = record.sparkSession
    fr = spark.createDataFrame([(str(f),) for f in grid], "f string").select(F.col("f").cast("decimal(4,2)").alias("f"))
    j = s.crossJoin(F.broadcast(fr))
    buy = F.col("pl_x") + F.col("f") * (F.col("ph_x") - F.col("pl_x"))
    j = j.withColumn("buy_f", buy)
    fill = F.coalesce(F.col("low_after") < F.col("buy_f"), F.lit(False))
    ret = pct_reported(F.col("close") - F.col("buy_f"), F.col("prev_close"))
    agg = j.groupBy("f").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(fill, 1)).alias("filled"),
        F.avg(F.when(fill, ret)).alias("mean_return"),
        F.count(F.when(fill & (F.col("close") > F.col("buy_f")), 1)).alias("wins"),
    )
    agg = F.broadcast(fr).join(agg, "f", "left").fillna(0, ["sessions", "filled", "wins"])
    return agg.select(
        F.col("f").cast("double").alias("fraction"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("filled").cast("bigint").alias("filled"),
        as_double(F.col("mean_return")).alias("mean_return"),
        F.when(F.col("filled") > 0, F.col("wins") / F.col("filled")).alias("win_share"),
    )


def fit_range_coefficients(record: DataFrame, bands: DataFrame) -> DataFrame:
    """Least-squares RANGE coefficient per band with the deviation term fixed.

    For band b, x = 0.7*amplitude and y = R - 0.3*rise_coef; the fit is
    sum(xy)/sum(xx).  The errors are averages of squared residuals, taken in a
    second pass with the fitted value joined back.
    """
    t = scored(record).select("amp_x", "range_band", "rise_coef", "real_amplitude")
    t = t.where(F.col("range_band").isNotNull() & F.col("rise_coef").isNotNull() & F.col("real_amplitude").isNotNull())
    x = (dec("0.7") * F.col("amp_x")).cast("decimal(20,4)")
    y = (F.col("real_amplitude").cast("decimal(20,2)") - dec("0.3") * F.col("rise_coef")).cast("decimal(20,4)")
    points = t.select(F.col("range_band").alias("band_id"), x.alias("x"), y.alias("y"))
    sums = points.groupBy("band_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    rng = bands.where(F.col("kind") == "RANGE").select("band_id", F.col("coefficient").cast("double").alias("current"))
    j = rng.join(sums, "band_id", "left")
    sxx, sxy = (F.col(c).cast("double") for c in ("sxx", "sxy"))
    j = j.withColumn("fitted", F.when(sxx != 0, sxy / sxx))

    def rmse(c):
        residual = F.col("y").cast("double") - F.col(c) * F.col("x").cast("double")
        return F.sqrt(F.avg(residual * residual)).alias(f"rmse_{c}")

    errors = points.join(F.broadcast(j.select("band_id", "current", "fitted")), "band_id").groupBy("band_id").agg(rmse("current"), rmse("fitted"))
    j = j.join(errors, "band_id", "left")
    return j.select(
        "band_id",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        "current",
        "fitted",
        F.col("rmse_current").alias("rmse_before"),
        F.col("rmse_fitted").alias("rmse_after"),
    )


def amplitude_quantiles(opening: DataFrame, closes: DataFrame, probes=QUANTILE_PROBES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error <= 1/accuracy)
    of opening and realised amplitude; each returned value occurs in its data."""
    o = opening.agg(F.percentile_approx(F.col("amp_x").cast("double"), probes, accuracy).alias("q"))
    c = closes.agg(F.percentile_approx("real_amplitude", probes, accuracy).alias("q"))
    ps = F.array(*[F.lit(p) for p in probes])
    j = o.select(F.col("q").alias("qo")).crossJoin(c.select(F.col("q").alias("qc")))  # one row each
    return j.select("qo", "qc", F.posexplode(ps).alias("i", "p")).select(
        "p", F.get("qo", F.col("i")).alias("opening_amplitude"), F.get("qc", F.col("i")).alias("real_amplitude")
    )


def screen_next_day_returns(picks: DataFrame) -> DataFrame:
    """Per screen, how its picks (``all_screens`` output) did on the next trading day."""
    agg = picks.groupBy("screen").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count("next_chg").alias("with_next"),
        F.avg("next_chg").alias("mean_next"),
        F.count(F.when(F.col("next_chg") > 0, 1)).alias("ups"),
    )
    return agg.select(
        F.col("screen").cast("int").alias("screen"),
        F.col("picks").cast("bigint").alias("picks"),
        F.col("with_next").cast("bigint").alias("with_next"),
        as_double(F.col("mean_next")).alias("mean_next_pct"),
        F.when(F.col("with_next") > 0, F.col("ups") / F.col("with_next")).alias("up_share"),
    )


def profile_hit_rates(records: dict[str, DataFrame]) -> DataFrame:
    """Per profile and date: scored sessions with a 09:40 bar and an open,
    hits and hit rate, so parameter sets can be compared side by side."""
    out = None
    for name, rec in records.items():
        h = trend_hit_rate(rec).withColumn("profile", F.lit(name))
        out = h if out is None else out.unionByName(h)
    return out.select(
        "profile",
        "trade_date",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("up_hits").cast("bigint").alias("up_hits"),
        F.col("down_hits").cast("bigint").alias("down_hits"),
        "hit_rate",
    )

