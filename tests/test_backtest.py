"""Trades at the forecast points, locked openings, the account and restated records, hand-worked."""

import datetime as dt
from decimal import Decimal as D

from tests.conftest import data_root
from tests.synthetic import DAYS, bar, daily, minute, opening_bars, write_tables
from tickweave.plans import batch

DAY = DAYS[1]


def market(spark, tmp_path, rows, prices=10):
    symbols = sorted({r[0] for r in rows})
    prior = [daily(s, DAYS[0], prices, prices, prices, prices, prices) for s in symbols]
    return write_tables(spark, str(tmp_path / "m"), minute_bars=rows, daily_bars=prior)


def test_trades(spark, tmp_path):
    """Opening 10.00 to 10.20, rising: the forecast is 3 % or more wide, bought a quarter up from the low."""
    rows = []
    for symbol in ("A", "B", "C", "D"):
        rows += opening_bars(symbol, DAY, 10, "10.20", 6, 1)
    quiet = [("09:43", "10.15", "10.15")]  # low and high between the points
    days = {
        "A": quiet + [("09:50", "10.00", "11.00"), ("10:00", "10.15", "11.00"), ("14:59", "10.15", "10.15")],
        "B": quiet + [("09:50", "10.00", "10.15"), ("14:59", "10.15", "10.15")],
        "C": quiet + [("14:59", "10.00", "10.15")],  # reached with the closing bar only
        "D": quiet + [("09:50", "10.00", "10.15"), ("10:00", "10.15", "11.00")],  # never closed
    }
    for symbol, later in days.items():
        rows += [bar(symbol, minute(DAY, t), "10.15", "10.15", h, low) for t, low, h in later]
    found = {r["symbol"]: r for r in batch.trade_point_backtest(spark, market(spark, tmp_path, rows)).collect()}
    assert set(found) == {"A", "B"}
    a, b = found["A"], found["B"]
    assert 10 < a["buy_point"] < 10.15 < a["sell_point"]
    # The entry bar reaches the sell point as well, but never sells.
    assert (a["entry_ts"], a["exit_ts"], a["target_hit"]) == (minute(DAY, "09:50"), minute(DAY, "10:00"), True)
    assert a["exit_price"] == a["sell_point"]
    assert (b["exit_ts"], b["exit_price"], b["target_hit"]) == (minute(DAY, "14:59"), 10.15, False)
    assert abs(b["ret"] - 100 * (10.15 / b["buy_point"] - 1)) < 1e-9


def test_locked_openings(spark, tmp_path):
    rows = []
    for symbol, price in (("A", 11), ("B", 11), ("C", "10.90"), ("D", 11)):
        rows += opening_bars(symbol, DAY, price, price, 12, 1)
    later = {
        "A": [("10:00", "10.50", 11), ("14:59", 11, 11)],  # breaks and returns
        "B": [("14:59", "10.90", "10.90")],
        "C": [("14:59", "10.90", "10.90")],  # exactly 9 %: not locked
        "D": [("10:00", 11, 11)],  # never closed
    }
    for symbol, bars in later.items():
        rows += [bar(symbol, minute(DAY, t), h, h, h, low) for t, low, h in bars]
    found = {r["symbol"]: r for r in batch.locked_open_forecasts(spark, market(spark, tmp_path, rows)).collect()}
    assert {s: (r["first_break"], r["held"]) for s, r in found.items()} == {
        "A": (minute(DAY, "10:00"), True), "B": (minute(DAY, "14:59"), False), "D": (None, None),
    }
    assert all(tuple(r)[3:9] == (1, 0.0, 11.0, 11.0, 11.0, 11.0) for r in found.values())


def test_split_and_missing_prices(spark, tmp_path):
    """A ten-for-one split on the third day; a day without previous close changes nothing."""
    rows = [daily("A", DAYS[0], 100, 100, 100, 100, 0), daily("A", DAYS[1], 110, 110, 110, 110, None), daily("A", DAYS[3], 12, 12, 11, 12, 11)]
    base = write_tables(spark, str(tmp_path / "m"), daily_bars=rows)
    found = {r["trade_date"]: (round(r["factor"], 9), round(r["adj_close"], 9)) for r in batch.adjusted_daily_bars(spark, base).collect()}
    assert found == {DAYS[0]: (0.1, 10), DAYS[1]: (0.1, 11), DAYS[3]: (1, 12)}
    before = batch.adjusted_daily_bars(spark, base, DAYS[2]).collect()
    assert [r["factor"] for r in before] == [1, 1]


def test_restated_records_complete_the_stored_ones(spark, tmp_path):
    """The records of the evening, with the restated ones in place of theirs, are today's."""
    base = str(data_root() / "odd")
    tables = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("minute_bars", "daily_bars", "trade_days", "ratio_bands")}
    tables["minute_bars"] = tables["minute_bars"].where("to_date(received_at) <= to_date(ts)")
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")

    def keyed(df):
        return {(r["symbol"], r["trade_date"]): tuple(r) for r in df.collect()}

    stored, present = keyed(batch.session_record_merge(spark, str(tmp_path))), keyed(batch.session_record_merge(spark, base))
    found = batch.restate_sessions(spark, base)
    restated = keyed(found.select(*batch.session_record_merge(spark, base).columns))
    assert restated and set(restated) == {k for k in present if stored.get(k) != present[k]}
    assert stored | restated == present
    assert {(r["symbol"], r["trade_date"]) for r in found.where("is_new").collect()} == set(present) - set(stored)
