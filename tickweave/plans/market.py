"""Shared derived frames of one data folder.

A ``Market`` builds each derived frame (calendar, daily metrics, clean bars,
forecasts, ...) once and hands out the same DataFrame object to every job, so
a composite job such as the replay scorecard is one lazy plan in which Spark
can reuse scans and exchanges between branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators import bars as bars_ops
from tickweave.operators import calendar as cal_ops
from tickweave.operators import daily as daily_ops
from tickweave.operators import features as feat_ops
from tickweave.operators import forecast as fc_ops
from tickweave.operators import sessions as ses_ops
from tickweave.operators.profiles import LIVE, Profile
from tickweave.sources.tables import MarketData


class Market:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.data = MarketData(spark, base_dir)
        self._memo: dict = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -------------------------------------------------------------- calendar
    @property
    def calendar(self) -> DataFrame:
        return self._get("calendar", lambda: cal_ops.build_trade_calendar(self.data.trade_days))

    def on_day(self, on=None) -> DataFrame:
        return self._get(("on", str(on)), lambda: cal_ops.resolve_day(self.calendar, on))

    # -------------------------------------------------------------- daily
    @property
    def daily(self) -> DataFrame:
        return self._get("daily", lambda: daily_ops.daily_base(self.data.daily_bars, self.calendar))

    @property
    def rolling(self) -> DataFrame:
        return self._get("rolling", lambda: daily_ops.rolling_high(self.daily))

    @property
    def activity(self) -> DataFrame:
        return self._get("activity", lambda: daily_ops.activity_stats(self.daily))

    # -------------------------------------------------------------- minute
    @property
    def previous(self) -> DataFrame:
        return self._get("previous", lambda: self.previous_of(self.data.minute_bars))

    def previous_of(self, bars: DataFrame) -> DataFrame:
        """Previous closes by symbol and day, the days of ``bars`` included."""
        dates = bars.select(F.to_date("ts").alias("day")).distinct()
        return bars_ops.previous_by_day(self.daily, self.calendar, dates)

    @property
    def bars(self) -> DataFrame:
        return self._get("bars", lambda: bars_ops.clean_minute_bars(self.data.minute_bars, self.previous))

    @property
    def features(self) -> DataFrame:
        return self._get("features", lambda: feat_ops.minute_features(self.bars))

    @property
    def events(self) -> DataFrame:
        return self._get("events", lambda: feat_ops.move_events(self.features, self.data.watchlist))

    @property
    def session_open(self) -> DataFrame:
        return self._get("open", lambda: bars_ops.session_open_price(self.bars))

    def closes(self, close_time: str = "14:59") -> DataFrame:
        return self._get(("closes", close_time), lambda: bars_ops.close_sessions(self.bars, close_time))

    # -------------------------------------------------------------- forecast
    @property
    def bands(self) -> DataFrame:
        return self._get("bands", lambda: fc_ops.band_table(self.data.ratio_bands))

    def opening(self, profile: Profile = LIVE) -> DataFrame:
        return self._get(("opening", profile), lambda: fc_ops.opening_stats(self.bars, profile))

    def predicted(self, profile: Profile = LIVE) -> DataFrame:
        return self._get(("pred", profile), lambda: fc_ops.predicted_amplitude(self.opening(profile), self.bands))

    def forecast(self, profile: Profile = LIVE) -> DataFrame:
        return self._get(("fc", profile), lambda: fc_ops.forecast_core(self.predicted(profile), profile))

    def first_hour(self, profile: Profile = LIVE) -> DataFrame:
        return self._get(("hour", profile), lambda: fc_ops.first_hour_stats(self.bars, profile))

    def correction(self, profile: Profile = LIVE) -> DataFrame:
        """The standalone 10:30 check: window-filtered forecast and first hour."""
        return self._get(
            ("corr", profile),
            lambda: fc_ops.correct_core(self.forecast(profile), self.first_hour(profile), self.bands, profile),
        )

    # -------------------------------------------------------------- one pass per session
    def summary(self, profile: Profile = LIVE, call_time: str = "09:40") -> DataFrame:
        """Every session-level aggregate in one pass over the bars."""
        return self._get(
            ("summary", profile, call_time),
            lambda: ses_ops.session_summary(self.bars, profile, call_time=call_time),
        )

    def record(self, profile: Profile = LIVE, call_time: str = "09:40") -> DataFrame:
        """Merged forecast, correction and close of every forecast session."""
        return self._get(
            ("record", profile, call_time),
            lambda: fc_ops.session_record(self.summary(profile, call_time), self.bands, profile),
        )
