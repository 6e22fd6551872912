"""Forecast, correction, recalibration and counters on hand-worked cases."""

from decimal import Decimal as D

import pytest

from tests.synthetic import DAYS, bar, clock_range, daily, minute, opening_bars, write_tables
from tickweave.plans import batch

PREV, DAY = DAYS[0], DAYS[1]

# (symbol, P, L, H, up bars, trend) -> (trend, A, pred_low, pred_high, buy, sell)
CASES = {
    "600001": ((10, "9.90", "10.20", 8, 1), (1, "5.7", "9.90", "10.47", "10.0425", "10.413")),
    "600002": ((10, "10.30", "10.80", 11, 1), (1, "7", "10.30", "11.00", "10.475", "10.93")),
    "300001": ((10, "10.30", "10.80", 11, 1), (1, "7.65", "10.30", "11.065", "10.49125", "10.9885")),
    "600003": ((10, "9.60", "10.30", 11, 1), (1, "8.28", "9.60", "10.428", "9.9312", "10.3038")),
    "600004": ((10, "9.60", "10.30", 1, -1), (-1, "8.28", "9.472", "10.30", "9.54652", "10.1344")),
    "600005": ((10, "9.00", "9.70", 1, -1), (-1, "7", "9.00", "9.70", "9.077", "9.518")),
    "600006": ((10, "11.00", "11.00", 12, -1), (-1, "2.4", "10.76", "11.00", "10.7864", "10.9376")),
    "600007": ((8, "8.00", "8.17", 6, 1), (1, "3.868", "8.00", "8.30944", "8.07736", "8.278496")),
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    dailies, minutes = [], []
    for sym, ((p, lo, hi, up, trend), _) in CASES.items():
        dailies.append(daily(sym, PREV, p, p, p, p, p))
        minutes += opening_bars(sym, DAY, lo, hi, up, trend)
    # Reversal: the first case's opening, a quiet rest of window a, then a
    # second half hour ranging 9.80-10.10 with 18 falling bars.
    dailies.append(daily("600010", PREV, 10, 10, 10, 10, 10))
    minutes += opening_bars("600010", DAY, "9.90", "10.20", 8, 1)
    for t in clock_range("09:43", 18):
        minutes.append(bar("600010", minute(DAY, t), "10.00", "10.00", "10.00", "10.00"))
    for i, t in enumerate(clock_range("10:01", 30)):
        if i < 18:
            o, c = D("10.05"), D("10.00")
        else:
            o, c = D("10.00"), D("10.05")
        h, lw = max(o, c), min(o, c)
        if i == 3:
            lw = D("9.80")
        if i == 5:
            h = D("10.10")
        minutes.append(bar("600010", minute(DAY, t), o, c, h, lw))
    # Recalibration: the first case whose range stays 9.90-10.20 until 10:30.
    dailies.append(daily("600011", PREV, 10, 10, 10, 10, 10))
    minutes += opening_bars("600011", DAY, "9.90", "10.20", 8, 1)
    for t in clock_range("09:43", 48):
        minutes.append(bar("600011", minute(DAY, t), "10.00", "10.01", "10.01", "10.00"))
    # Counters: bar averages 10.00, 10.10, 10.15, 10.05 over P 10.
    dailies.append(daily("600020", PREV, 10, 10, 10, 10, 10))
    for t, px in zip(clock_range("09:31", 4), ("10.00", "10.10", "10.15", "10.05")):
        minutes.append(bar("600020", minute(DAY, t), px, px, px, px))
    return write_tables(spark, folder, daily_bars=dailies, minute_bars=minutes)


def _approx(x, y):
    return x == pytest.approx(float(D(y)), abs=1e-9)


@pytest.mark.parametrize("symbol", sorted(CASES))
def test_forecast_vector(spark, market, symbol):
    rows = {r.symbol: r for r in batch.forecast_sessions(spark, market).collect()}
    r = rows[symbol]
    trend, a, pl, ph, buy, sell = CASES[symbol][1]
    assert r.trend == trend
    assert _approx(r.pred_amplitude, a)
    assert _approx(r.pred_low, pl)
    assert _approx(r.pred_high, ph)
    assert _approx(r.buy_point, buy)
    assert _approx(r.sell_point, sell)


def test_half_even_opening_amplitude(spark, market):
    rows = {r.symbol: r for r in batch.opening_range(spark, market).collect()}
    assert rows["600007"].amplitude == pytest.approx(2.12)
    assert rows["600001"].deviation == 2


def test_reversal_reprices(spark, market):
    rows = {r.symbol: r for r in batch.correct_forecasts(spark, market).collect()}
    r = rows["600010"]
    assert (r.trend, r.revised) == (-1, 1)
    assert _approx(r.pred_amplitude, "7.44")
    assert _approx(r.pred_low, "9.456")
    assert _approx(r.pred_high, "10.20")
    assert _approx(r.buy_point, "9.5304")
    assert _approx(r.sell_point, "10.014")
    assert rows["600011"].revised == 0


def test_recalibration(spark, market):
    rows = {r.symbol: r for r in batch.recalibrate_forecasts(spark, market).collect()}
    r = rows["600011"]
    assert _approx(r.pred_low, "9.90") and _approx(r.pred_high, "10.20")
    assert _approx(r.buy_point, "9.99") and _approx(r.sell_point, "10.17")
    assert _approx(r.window_amplitude, "3.00") and _approx(r.pred_amplitude, "5.7")


def test_move_counters(spark, market):
    rows = batch.minute_bar_features(spark, market).where("symbol = '600020'").orderBy("ts").collect()
    assert [round(r.move_pct, 9) for r in rows] == [0, 1, 0.5, -1]
    assert [r.surge_count for r in rows] == [0, 1, 1, 1]
    assert [r.plunge_count for r in rows] == [0, 0, 0, 1]


def test_session_record_uses_flip(spark, market):
    rows = {r.symbol: r for r in batch.session_record_merge(spark, market).collect()}
    assert rows["600010"].trend == -1 and rows["600010"].revised == 1
    assert rows["600001"].revised is None
    assert rows["600001"].close is None
