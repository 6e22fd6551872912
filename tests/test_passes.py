"""Composite jobs read the bars once, however many screens or signals they look at."""

from tests.synthetic import DAYS, bar, daily, ddl, minute, write_tables
from tickweave.operators.bars import clean_minute_bars, close_sessions, closes_of, last_closes, latest_deliveries
from tickweave.plans import batch


def scans(query) -> int:
    """How often the plan of ``query`` reads a table of bars."""
    return query._jdf.queryExecution().optimizedPlan().toString().count("Relation [symbol")


def tables(spark, path) -> str:
    days = [daily("600001", day, 10, 11, 9, 10.5, 10) for day in DAYS[:3]]
    return write_tables(spark, str(path), daily_bars=days, minute_bars=[bar("600001", minute(DAYS[1], "09:31"), 10, 10, 10, 10)])


def test_next_day_returns_read_the_daily_bars_once(spark, tmp_path):
    assert scans(batch.screen_next_day_returns(spark, tables(spark, tmp_path))) == 1


def test_hit_rates_read_no_bars_beside_signals_and_closes(spark, tmp_path):
    base = tables(spark, tmp_path)
    parts = scans(batch.signal_feed(spark, base)) + scans(batch.close_sessions(spark, base))
    assert scans(batch.signal_hit_rates(spark, base)) <= parts


def sessions_of_three_days(spark):
    """Made-up bars: the last session lacks its 14:59 bar, the one before has a revised one."""
    rows = [bar(s, minute(day, at), 10, px, 12, 9) for s, px in (("600001", 10), ("600002", 11)) for day in DAYS[:3] for at in ("09:31", "14:59") if (day, at) != (DAYS[2], "14:59")]
    rows.append(bar("600001", minute(DAYS[1], "14:59"), 10, 12, 13, 9, received=minute(DAYS[1], "15:30")))
    rows.append(bar("600002", minute(DAYS[2], "14:59"), 10, None, 13, 9))
    prices = [(s, day, None if (s, day) == ("600002", DAYS[1]) else 10) for s in ("600001", "600002") for day in DAYS[:3]]
    previous = spark.createDataFrame(prices, "symbol string, trade_date date, p int").selectExpr("symbol", "trade_date", "CAST(p AS decimal(12,2)) prev_close")
    return spark.createDataFrame(rows, ddl("minute_bars")), previous


def test_previous_closes_are_joined_to_sessions(spark):
    rows, previous = sessions_of_three_days(spark)
    bars = latest_deliveries(rows)
    closes = closes_of(bars, previous)
    wanted = close_sessions(bars.join(previous, ["symbol", "trade_date"]))
    assert sorted(closes.collect()) == sorted(wanted.collect()) and wanted.count() == 3
    plan = closes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_last_closes_equal_the_latest_of_all_closes(spark):
    rows, previous = sessions_of_three_days(spark)
    latest = {}
    for r in sorted(close_sessions(clean_minute_bars(rows, previous)).collect(), key=lambda r: r["trade_date"]):
        latest[r["symbol"]] = r
    assert {s: r["trade_date"] for s, r in latest.items()} == {"600001": DAYS[1], "600002": DAYS[0]}
    assert {r["symbol"]: r for r in last_closes(rows, previous).collect()} == latest
