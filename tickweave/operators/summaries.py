"""Summaries over the market, its signals and its forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions.exprs import clock, dec
from tickweave.operators.daily import at_offset

PERIODS = (5, 15, 30, 60)
# Sessions as seconds after midnight: start and last bar.
MORNING = (34200, 41400)
AFTERNOON = (46800, 54000)


def market_breadth(base: DataFrame, streaks: DataFrame, strong_pct: str = "9") -> DataFrame:
    """Per trading day, how the whole market moved.

    ``base`` is ``daily_base`` output, ``streaks`` that of ``limit_up_streaks``.
    ``carried`` counts the symbols strong on this trading day and the one
    before; ``carry_rate`` is their share of those strong the day before that
    traded today.
    """
    change = F.col("chg_x")
    strong, before = change > dec(strong_pct), F.col("before.chg_x") > dec(strong_pct)
    days = base.select("trade_date", "chg_x", at_offset(1, "chg_x").alias("before")).where(change.isNotNull())
    counted = days.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(change > 0).alias("risers"),
        F.count_if(change < 0).alias("fallers"),
        F.count_if(strong).alias("strong"),
        F.count_if(change < -dec(strong_pct)).alias("weak"),
        F.median(change.cast("double")).alias("median_change"),
        F.count_if(strong & before).alias("carried"),
        F.count_if(before).alias("strong_before"),
    )
    longest = streaks.groupBy("trade_date").agg(F.max("streak").alias("longest_run"))
    return counted.join(longest, "trade_date", "left").select(
        "trade_date", "symbols", "risers", "fallers", "strong", "weak", "median_change",
        F.coalesce("longest_run", F.lit(0)).alias("longest_run"),
        "carried",
        F.when(F.col("strong_before") > 0, F.col("carried") / F.col("strong_before")).alias("carry_rate"),
    )


def resample_bars(bars: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Clean minute bars rolled up to periods that never span the lunch break.

    A bar belongs to the period that ends at or after it; the 09:30 auction bar
    belongs to the first.  One aggregate keeps the bars' session partitioning.
    """
    t = clock(F.col("ts"))
    start = F.when(t.between(*MORNING), MORNING[0]).when((t > AFTERNOON[0]) & (t <= AFTERNOON[1]), AFTERNOON[0])
    placed = bars.withColumn("_start", start).where("_start IS NOT NULL").withColumn("minutes", F.explode(F.array(*map(F.lit, periods))))
    seconds = F.col("minutes") * 60
    end = F.col("_start") + F.greatest(F.lit(1), F.ceil((t - F.col("_start")) / seconds)) * seconds
    return placed.withColumn("_end", end.cast("int")).groupBy("symbol", "trade_date", "minutes", "_end").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").cast("decimal(30,2)").alias("turnover"),
        F.count(F.lit(1)).alias("bars"),
    ).select(
        "symbol", "minutes",
        (F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("_end"))).alias("ts"),
        "open", "high", "low", "close", "volume", "turnover", "bars",
    )


def recalibrated_record(record: DataFrame, recalibrated: DataFrame) -> DataFrame:
    """Merged session records with the 10:30 band beside the one it replaces."""
    points = {"pred_low": "final_low", "pred_high": "final_high", "buy_point": "final_buy_point", "sell_point": "final_sell_point"}
    new = recalibrated.select("symbol", "trade_date", "window_amplitude", *[F.col(c).alias(f"_{c}") for c in points], F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    return record.join(new, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", "prev_close", "open", "trend", "pred_amplitude", *points, "revised",
        hit.alias("recalibrated"), "window_amplitude",
        *[F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(final) for c, final in points.items()],
        "low", "high", "close", "real_amplitude",
    )


def signal_hit_rates(signals: DataFrame, bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Per signal kind, how often the close lay on the signalled side of the signal's bar.

    A held plunge signals down, every other kind up.  A signal counts once its
    session is closed, if its bar came before the closing one.  Signals that
    carry their bar's ``price`` (``bar_signals``) need no second look at the bars.
    """
    if "price" not in signals.columns:
        price = bars.select("symbol", "ts", "trade_date", F.col("close").alias("price"))
        signals = signals.select("symbol", "ts", "kind").join(price, ["symbol", "ts"], "left")
    ends = closes.select("symbol", "trade_date", F.col("close").alias("end"), "prev_close")
    j = signals.join(ends, ["symbol", "trade_date"], "left")
    scored = F.col("end").isNotNull() & F.col("price").isNotNull() & (clock(F.col("ts")) < 14 * 3600 + 59 * 60)
    hit = F.when(F.col("kind") == "held_plunge", F.col("end") < F.col("price")).otherwise(F.col("end") > F.col("price"))
    move = 100 * (F.col("end") - F.col("price")).cast("double") / F.col("prev_close").cast("double")
    agg = j.groupBy("kind").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(scored).alias("scored"),
        F.count_if(scored & hit).alias("hits"),
        F.avg(F.when(scored, move)).alias("mean_move"),
    )
    rate = F.when(F.col("scored") > 0, F.col("hits") / F.col("scored"))
    return agg.select("kind", "signals", "scored", "hits", rate.alias("hit_rate"), "mean_move")
