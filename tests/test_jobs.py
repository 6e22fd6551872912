"""Writing jobs are safe to rerun: a second run of the same day adds or
changes nothing."""

from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.synthetic import DAYS, daily, opening_bars, write_tables
from tickweave.plans import batch, jobs


def count(spark, path):
    files = list(Path(path).rglob("*.parquet"))
    return spark.read.parquet(path).count() if files else 0


def test_nights_build_on_each_other(spark, tmp_path):
    """The second run of the same nights loads and adds nothing, and closes and picks the same."""
    base, out = str(data_root() / "odd"), str(tmp_path / "store")
    first = jobs.catch_up_run(spark, base, out).orderBy("trade_date").collect()
    watchlist = jobs.StoredData(spark, base, out).watchlist
    symbols = [r[0] for r in watchlist.select("symbol").collect()]
    delivered = [r[0] for r in spark.read.parquet(f"{base}/watchlist.parquet").select("symbol").collect()]
    added = sum(r["gainers_added"] + r["active_added"] for r in first)
    assert len(first) > 1 and sum(r["bars_loaded"] for r in first) > 0
    assert len(symbols) == len(delivered) + added and len(set(symbols)) == len(set(delivered)) + added
    assert watchlist.where("name IS NULL").count() == 0
    again = jobs.catch_up_run(spark, base, out).orderBy("trade_date").collect()
    assert [(r["trade_date"], r["closed"], 0, 0, 0, r["picks"]) for r in first] == [tuple(r) for r in again]


def test_correction_changes_only_its_columns(spark, tmp_path):
    base, out = str(data_root() / "sf0.01"), str(tmp_path / "store")
    day = [r[0] for r in batch.correct_forecasts(spark, base).where("revised = 1").select("trade_date").limit(1).collect()]
    jobs.store_forecasts(spark, base, out, day)
    table = jobs.forecast_table(spark, out)
    before = {r["symbol"]: r for r in table.read().collect()}
    jobs.store_corrections(spark, base, out, day)
    revised = {r["symbol"]: r for r in batch.correct_forecasts(spark, base).where(F.col("trade_date").isin(day)).collect()}
    after = table.read().collect()
    assert len(after) == len(before) > 0 and any(r["revised"] == 1 for r in after)
    for r in after:
        source = revised[r["symbol"]] if r["revised"] == 1 else before[r["symbol"]]
        assert all(r[c] == source[c] for c in ("trend", "pred_low", "buy_point"))


def test_replay_rerun_and_restatement(spark, tmp_path):
    """Rerunning a month or restating late sessions leaves the records of the whole tables."""
    base, out = str(data_root() / "odd"), str(tmp_path / "store")
    jobs.run_replay(spark, base, out)
    wanted = batch.session_record_merge(spark, base)
    table = jobs.kept_results(spark, out, "session_records", wanted)
    records = sorted(map(str, wanted.collect()))
    assert sorted(map(str, table.read().collect())) == records
    jobs.run_replay(spark, base, out, "2025-11-01", "2025-11-30")
    jobs.run_restatement(spark, base, out)
    assert sorted(map(str, table.read().collect())) == records


def test_stored_forecast_of_a_locked_opening(spark, tmp_path):
    rows = opening_bars("A", DAYS[1], 11, 11, 12, 1)
    base = write_tables(spark, str(tmp_path / "m"), minute_bars=rows, daily_bars=[daily("A", DAYS[0], 10, 10, 10, 10, 10)])
    out = str(tmp_path / "store")
    jobs.store_forecasts(spark, base, out, [DAYS[1]])
    assert jobs.forecast_table(spark, out).read().first()["trend"] == -1
    jobs.store_locked_forecasts(spark, base, out, [DAYS[1]])
    stored = jobs.forecast_table(spark, out).read().collect()
    assert [(r["trend"], r["buy_point"], r["sell_point"]) for r in stored] == [(1, 11.0, 11.0)]


def test_live_tick_rerun_adds_nothing(spark, tmp_path):
    base = str(data_root() / "sf0.01")
    out = str(tmp_path / "store")
    jobs.run_live_tick(spark, base, out)
    n = count(spark, f"{out}/minute_bars")
    jobs.run_live_tick(spark, base, out)
    assert count(spark, f"{out}/minute_bars") == n > 0


def test_trading_day(spark, tmp_path):
    """The day's sessions agree with the jobs on whole tables; a second run returns and stores the same."""
    base, out = str(data_root() / "odd"), str(tmp_path / "store")
    on = batch.signal_feed(spark, base).join(spark.read.parquet(f"{base}/watchlist.parquet").select("symbol"), "symbol", "left_semi").groupBy(
        F.to_date("ts").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"]
    first = sorted(map(tuple, jobs.trading_day_run(spark, base, out, on).collect()), key=str)
    sizes = {t: count(spark, f"{out}/{t}") for t in ("minute_bars", "move_events", "signals", "outbox", "digest_outbox")}
    assert sorted(map(tuple, jobs.trading_day_run(spark, base, out, on).collect()), key=str) == first
    assert {t: count(spark, f"{out}/{t}") for t in sizes} == sizes and sizes["signals"] > 0
    opened = {r["symbol"]: (r["prev_close"], r["high12"]) for r in batch.open_watch_sessions(spark, base).where(F.col("trade_date") == on).collect()}
    assert {r[0]: r[2:4] for r in first} == opened
    records = {r["symbol"]: tuple(r)[3:] for r in batch.session_record_merge(spark, base).where(F.col("trade_date") == on).collect()}
    assert {r[0]: r[4:-4] for r in first if r[5] is not None} == {s: r for s, r in records.items() if s in opened}
    signals = dict(batch.signal_feed(spark, base).where(F.to_date("ts") == F.lit(on)).groupBy("symbol").count().collect())
    assert {r[0]: r[-1] for r in first} == {s: signals.get(s, 0) for s in opened}
