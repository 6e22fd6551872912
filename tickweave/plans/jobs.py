"""Jobs that write their results: the nightly run, the live minute tick and
the whole-market replay.  Each takes the data folder it reads and the store
folder it writes, and can be rerun for the same day without changing the
result.  Writes go to the store only, never to the folder being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.exprs import UNKNOWN_NAME
from tickweave.operators import features as feat_ops
from tickweave.operators import forecast as fc_ops
from tickweave.operators import screens as scr_ops
from tickweave.operators import signals as sig_ops
from tickweave.operators import watchlist as wl_ops
from tickweave.operators.bars import clean_minute_bars, close_sessions, last_closes
from tickweave.operators.evaluation import replay_scorecard
from tickweave.plans import batch
from tickweave.plans.market import Market
from tickweave.sources import payloads as pay_ops
from tickweave.sources import store
from tickweave.sources.tables import MarketData, table_ddl
from tickweave.sources.versions import VersionedTable


CLOSES_DDL = "symbol string, trade_date date, prev_close decimal(12,2), low decimal(12,2), high decimal(12,2), close decimal(12,2), real_amplitude double"
PICKS_DDL = "symbol string, trade_date date, screen int, name string, score double"
FORECAST_DDL = (
    "symbol string, trade_date date, trend int, pred_amplitude double, pred_low double, pred_high double, "
    "buy_point double, sell_point double, revised int"
)
POINTS = ["trend", "pred_amplitude", "pred_low", "pred_high", "buy_point", "sell_point"]


class StoredData(MarketData):
    """The tables of a data folder with what the jobs have stored since.

    Loaded minute and daily bars come on top of the delivered ones; once a night
    has been run, the kept watchlist takes the place of the delivered one.
    """

    def __init__(self, spark: SparkSession, base_dir: str, store_dir: str):
        super().__init__(spark, base_dir)
        self.store_dir = store_dir
        self.kept_watchlist = VersionedTable(spark, f"{store_dir}/watchlist", table_ddl("watchlist"), by_day=False)

    def table(self, name: str) -> DataFrame:
        if name == "watchlist" and not self.kept_watchlist.is_new():
            return self.kept_watchlist.read()
        rows = super().table(name)
        stored = f"{self.store_dir}/{name}"
        if name in ("minute_bars", "daily_bars") and store.exists(self.spark, stored):
            rows = rows.unionByName(self.spark.read.schema(f"{table_ddl(name)}, trade_date date" if name == "minute_bars" else table_ddl(name)).parquet(stored).select(*rows.columns))
        return rows


class LiveDay(StoredData):
    """What the live jobs of one day need: its minute bars and the daily history, of watched symbols only."""

    def __init__(self, spark: SparkSession, base_dir: str, store_dir: str, on):
        super().__init__(spark, base_dir, store_dir)
        self.on = on

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name == "minute_bars":
            rows = rows.where(F.to_date("ts") == F.lit(self.on))
        if name in ("minute_bars", "daily_bars"):
            rows = rows.join(self.watchlist.select("symbol").distinct(), "symbol", "left_semi").select(*rows.columns)
        return rows


def stored_market(spark: SparkSession, base_dir: str, store_dir: str) -> Market:
    m = Market(spark, base_dir)
    m.data = StoredData(spark, base_dir, store_dir)
    return m


def _appended(rows: DataFrame, target: str, keys: list[str]) -> int:
    """Appends rows that ``target`` lacks and says how many there were."""
    rows = rows.persist()
    try:
        count = rows.count()  # before the write, after which `rows` may read its own result
        store.append_new(rows, target, keys)
        return count
    finally:
        rows.unpersist()


def run_end_of_day(spark: SparkSession, base_dir: str, store_dir: str, on=None) -> dict:
    """One night: close the day's sessions, load its daily bars, refresh, name
    and extend the watchlist, and store the day's picks.

    Works on what earlier nights left in the store, so nothing is loaded or
    added twice.  Returns the day and what was closed, loaded, added and picked.
    """
    m = stored_market(spark, base_dir, store_dir)
    day = m.on_day(on).select("on_date", "on_idx").first()
    on = day["on_date"]
    done: dict = {"trade_date": on}

    # Only the day's bars are shuffled to close it.
    todays = m.data.minute_bars.where(F.to_date("ts") == F.lit(on))
    sessions = VersionedTable(spark, f"{store_dir}/sessions_closed", CLOSES_DDL)
    sessions.replace(close_sessions(clean_minute_bars(todays, m.previous)), [on])
    done["closed"] = sessions.read([on]).count()

    loaded = pay_ops.new_daily_bars(pay_ops.parse_daily_lines(m.data.bar_payloads), m.data.daily_bars, m.on_day(on))
    done["bars_loaded"] = _appended(loaded.withColumn("name", F.lit(None).cast("string")).select(*m.data.daily_bars.columns), f"{store_dir}/daily_bars", ["symbol", "trade_date"])

    m = stored_market(spark, base_dir, store_dir)
    watchlist, listings, date = m.data.watchlist, m.data.listings, m.on_day(on)
    gainers = wl_ops.promote_gainers(m.daily, listings, watchlist, date).select("symbol", "name", F.lit("gainers").alias("via"))
    watched = watchlist.select("symbol").union(gainers.select("symbol"))
    active = wl_ops.promote_active(m.activity, listings, watched, date).select("symbol", "name", F.lit("active").alias("via"))
    added = gainers.union(active).persist()
    counts = {r["via"]: r["count"] for r in added.groupBy("via").count().collect()}
    done |= {f"{via}_added": counts.get(via, 0) for via in ("gainers", "active")}
    # Prices come from the latest closed session of the watched symbols alone.
    watched_bars = m.data.minute_bars.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")
    prices = wl_ops.refresh_watchlist_prices(watchlist, last_closes(watched_bars, m.previous))
    refreshed = store.keyed_update(watchlist, prices, ["symbol"], ["last_price", "prev_close"])
    new = added.select("symbol", "name", F.lit(False).alias("held"), F.lit(on).cast("timestamp_ntz").alias("added_at"))
    grown = refreshed.unionByName(new, allowMissingColumns=True).withColumn("name", F.coalesce("name", F.lit(UNKNOWN_NAME)))
    m.data.kept_watchlist.replace(grown)
    added.unpersist()

    picks = VersionedTable(spark, f"{store_dir}/picks", PICKS_DDL)
    picks.replace(scr_ops.end_of_day_screens(m.daily, listings, date), [on])
    done["picks"] = picks.read([on]).count()
    return done


def catch_up_run(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Loads all landed responses, then runs every missed night, earliest first.

    The nights are the trading days that any landed daily line is dated.  One row
    per night with what it closed, loaded, added and picked; run again on the
    same store, the job loads and adds nothing.  Without ``store_dir`` the
    results go to a new folder under ``spark.checkpoint.dir``.
    """
    store_dir = store_dir or store.new_store_folder(spark)
    m = stored_market(spark, base_dir, store_dir)
    lines = pay_ops.parse_minute_lines(m.data.bar_payloads)
    store.append_new(pay_ops.quarantine(lines), f"{store_dir}/quarantine", ["request_id", "line_no"], by_day=False)
    landed = m.data.bar_payloads.select("request_id", F.col("requested_at").alias("received_at"))
    new = pay_ops.new_minute_bars(lines, m.data.minute_bars).join(landed, "request_id").select(*m.data.minute_bars.columns)
    store.append_new(new, f"{store_dir}/minute_bars", ["symbol", "ts"])
    dates = pay_ops.parse_daily_lines(m.data.bar_payloads).where("ok").select("trade_date").join(m.data.trade_days, "trade_date", "left_semi")
    nights = [run_end_of_day(spark, base_dir, store_dir, r[0]) for r in dates.distinct().orderBy("trade_date").collect()]
    columns = ["closed", "bars_loaded", "gainers_added", "active_added", "picks"]
    return spark.createDataFrame([(n["trade_date"], *(n[c] for c in columns)) for n in nights], "trade_date date, " + ", ".join(f"{c} long" for c in columns))


def forecast_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{store_dir}/forecasts", FORECAST_DDL)


def store_forecasts(spark: SparkSession, base_dir: str, store_dir: str, days: list) -> None:
    """At 09:42: the days' forecasts take the place of earlier ones."""
    forecasts = fc_ops.forecast_view(Market(spark, base_dir).forecast()).where(F.col("trade_date").isin(days))
    forecast_table(spark, store_dir).replace(forecasts.withColumn("revised", F.lit(None).cast("int")), days)


def store_locked_forecasts(spark: SparkSession, base_dir: str, store_dir: str, days: list) -> None:
    """Openings locked at the upper limit count as rising in the stored forecasts of ``days``."""
    locked = batch.locked_open_forecasts(spark, base_dir).where(F.col("trade_date").isin(days))
    forecast_table(spark, store_dir).update(locked, fc_ops.SESSION_KEYS, POINTS)


def store_corrections(spark: SparkSession, base_dir: str, store_dir: str, days: list) -> None:
    """At 10:30: checked sessions are marked, revised ones get their new trend and points."""
    corrections = fc_ops.correct_view(Market(spark, base_dir).correction()).where(F.col("trade_date").isin(days)).persist()
    table = forecast_table(spark, store_dir)
    table.update(corrections, fc_ops.SESSION_KEYS, ["revised"])
    table.update(corrections.where("revised = 1"), fc_ops.SESSION_KEYS, POINTS)
    corrections.unpersist()


def run_live_tick(spark: SparkSession, base_dir: str, store_dir: str) -> None:
    """Load new bars of watched symbols, store bars, events and alerts."""
    m = stored_market(spark, base_dir, store_dir)
    frames = batch.live_tick_frames(m)
    store.append_new(frames["quarantine"], f"{store_dir}/quarantine", ["request_id", "line_no"], by_day=False)
    # Events first: they are derived from the bars that the store still lacks.
    store.append_new(feat_ops.move_events_view(frames["events"]), f"{store_dir}/move_events", ["symbol", "ts"])
    landed = m.data.bar_payloads.select("request_id", F.col("requested_at").alias("received_at"))
    bars = frames["new_bars"].join(landed, "request_id").select(*m.data.minute_bars.columns)
    store.append_new(bars, f"{store_dir}/minute_bars", ["symbol", "ts"])


def kept_results(spark: SparkSession, store_dir: str, name: str, rows: DataFrame) -> VersionedTable:
    """The stored table ``name`` with the columns of ``rows``."""
    return VersionedTable(spark, f"{store_dir}/{name}", ", ".join(f"{c} {t}" for c, t in rows.dtypes))


def trading_day_run(spark: SparkSession, base_dir: str, store_dir: str | None = None, on=None) -> DataFrame:
    """The live day in one run, by default the latest: one row per session opened for a watched symbol.

    Loads the landed minute responses, then forecasts, corrects and closes the
    day's sessions, appends their signals, alerts and digests, and takes the
    closes over into the watchlist.  Run again on the same store, it returns the
    same rows and appends nothing.  Without ``store_dir`` the results go to a new
    folder under ``spark.checkpoint.dir``.
    """
    store_dir = store_dir or store.new_store_folder(spark)
    run_live_tick(spark, base_dir, store_dir)
    m = stored_market(spark, base_dir, store_dir)
    on = m.on_day(on).first()["on_date"]
    m.data = LiveDay(spark, base_dir, store_dir, on)
    watchlist, keys = m.data.watchlist, fc_ops.SESSION_KEYS

    signals = batch.signals_of(m).persist()
    store.append_new(signals, f"{store_dir}/signals", ["symbol", "ts", "kind"])
    alerts = sig_ops.route_alerts(batch.alerts_of(m), m.data.recipients, m.data.listings)
    store.append_new(alerts, f"{store_dir}/outbox", ["symbol", "recipient", "ts"])
    digests = sig_ops.route_digests(batch.digests_of(m), m.data.recipients)
    store.append_new(digests, f"{store_dir}/digest_outbox", ["ts", "recipient", "route"])

    opened = wl_ops.open_watch_sessions(m.daily, m.calendar, watchlist).where(F.col("trade_date") == F.lit(on))
    bars = m.bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("bars"))
    moves = m.features.groupBy(*keys).agg(*[F.max_by(c, "ts").alias(c) for c in ("surge_count", "plunge_count")])
    signalled = store.with_day(signals).groupBy(*keys).agg(F.count(F.lit(1)).alias("signals"))
    sessions = opened.select(*keys, "prev_close", "high12")
    for part in (fc_ops.session_record_view(m.record()).drop("prev_close"), bars, moves, signalled):
        sessions = sessions.join(part, keys, "left")
    sessions = sessions.fillna(0, ["bars", "surge_count", "plunge_count", "signals"])
    stored = kept_results(spark, store_dir, "live_sessions", sessions)
    stored.replace(sessions, [on])
    signals.unpersist()

    prices = wl_ops.refresh_watchlist_prices(watchlist, m.closes())
    m.data.kept_watchlist.replace(store.keyed_update(watchlist, prices, ["symbol"], ["last_price", "prev_close"]))
    return stored.read([on])


def run_replay(spark: SparkSession, base_dir: str, store_dir: str, date_from=None, date_to=None) -> None:
    """Per-session records and the daily scorecard; a rerun of a date range
    replaces only those dates."""
    record = Market(spark, base_dir).record()
    if date_from is not None:
        record = record.where(F.col("trade_date") >= F.lit(date_from))
    if date_to is not None:
        record = record.where(F.col("trade_date") <= F.lit(date_to))
    for name, rows in (("session_records", fc_ops.session_record_view(record)), ("scorecard", replay_scorecard(record))):
        kept_results(spark, store_dir, name, rows).replace_range(rows, date_from, date_to)


def run_restatement(spark: SparkSession, base_dir: str, store_dir: str) -> None:
    """After late bars have come: the session records that they change are stored anew, the others stay."""
    restated = batch.restate_sessions(spark, base_dir)
    rows = restated.select(*batch.session_record_merge(spark, base_dir).columns)
    kept_results(spark, store_dir, "session_records", rows).merge(rows, fc_ops.SESSION_KEYS)
