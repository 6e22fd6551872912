"""Market summaries, hand-worked."""

import datetime as dt
from decimal import Decimal

from tickweave.operators import bars as bars_ops
from tickweave.operators import calendar as cal_ops
from tickweave.operators import evaluation as ev
from tickweave.operators import summaries

DAY = dt.date(2025, 3, 4)


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{DAY} {clock}")


def bars(spark, rows):
    rows = [(s, at(t), DAY, Decimal(o), Decimal(c), Decimal(h), Decimal(low), v, None) for s, t, o, c, h, low, v in rows]
    return spark.createDataFrame(
        rows,
        "symbol string, ts timestamp_ntz, trade_date date, open decimal(12,2), close decimal(12,2), high decimal(12,2), "
        "low decimal(12,2), volume long, turnover decimal(20,2)",
    )


def test_resample_keeps_lunch_apart(spark):
    clean = bars(spark, [
        ("A", "09:30", 10, 11, 12, 9, 1), ("A", "09:35", 11, 12, 13, 11, 2), ("A", "09:36", 12, 9, 12, 8, 4),
        ("A", "11:30", 9, 10, 10, 9, 8), ("A", "13:00", 1, 1, 1, 1, 99), ("A", "13:01", 10, 11, 11, 10, 16),
    ])
    found = {(r["minutes"], r["ts"].strftime("%H:%M")): (int(r["open"]), int(r["high"]), int(r["low"]), int(r["close"]), r["volume"], r["turnover"], r["bars"])
             for r in summaries.resample_bars(clean).collect()}
    assert found[5, "09:35"] == (10, 13, 9, 12, 3, None, 2)
    assert found[5, "09:40"] == (12, 12, 8, 9, 4, None, 1)
    assert found[60, "10:30"] == (10, 13, 8, 9, 7, None, 3)
    assert found[60, "11:30"][4] == 8 and found[60, "14:00"][4] == 16
    for n in summaries.PERIODS:
        assert sum(v[4] for k, v in found.items() if k[0] == n) == 31


def test_breadth_carries_strong_symbols(spark):
    rows = [("A", 1, "9.5"), ("A", 2, "9.1"), ("B", 1, "9.01"), ("B", 2, "-9.5"), ("C", 1, "9.2"), ("D", 2, "0"), ("E", 2, None)]
    base = spark.createDataFrame(
        [(s, DAY + dt.timedelta(days=d), d, None if c is None else Decimal(c)) for s, d, c in rows],
        "symbol string, trade_date date, day_idx int, chg_x decimal(12,4)",
    )
    streaks = spark.createDataFrame([("A", DAY + dt.timedelta(days=2), 2)], "symbol string, trade_date date, streak int")
    first, second = (tuple(r)[1:] for r in summaries.market_breadth(base, streaks).orderBy("trade_date").collect())
    assert first == (3, 3, 0, 3, 0, 9.2, 0, 0, None)
    assert second == (3, 1, 1, 1, 1, 0.0, 2, 1, 0.5)


def test_signal_hits(spark):
    clean = bars(spark, [("A", "10:00", 10, 10, 10, 10, 1), ("A", "14:59", 11, 11, 11, 11, 1)])
    closes = spark.createDataFrame([("A", DAY, Decimal(11), Decimal(10))], "symbol string, trade_date date, close decimal(12,2), prev_close decimal(12,2)")
    signals = spark.createDataFrame(
        [("A", at("10:00"), "deep_dip"), ("A", at("10:00"), "held_plunge"), ("A", at("14:59"), "deep_dip")], "symbol string, ts timestamp_ntz, kind string"
    )
    found = {r["kind"]: tuple(r)[1:] for r in summaries.signal_hit_rates(signals, clean, closes).collect()}
    assert found == {"deep_dip": (2, 1, 1, 1.0, 10.0), "held_plunge": (1, 1, 0, 0.0, 10.0)}


def test_bar_far_past_the_calendar_has_a_previous_day(spark):
    calendar = cal_ops.build_trade_calendar(spark.createDataFrame([(DAY,)], "trade_date date"))
    far = DAY + dt.timedelta(days=400)
    dates = spark.createDataFrame([(far,), (DAY,)], "day date")
    daily = spark.createDataFrame([("A", DAY, Decimal(7), None)], "symbol string, trade_date date, close decimal(12,2), chg_x decimal(12,2)")
    found = {r["trade_date"]: r["prev_close"] for r in bars_ops.previous_by_day(daily, calendar, dates).collect()}
    assert found[far] == Decimal(7) and DAY not in found


RECORD = (
    "symbol string, trade_date date, prev_close decimal(12,2), trend int, pl_x decimal(20,4), ph_x decimal(20,4), low_after decimal(12,2), "
    "close decimal(12,2), real_amplitude double, amp_x decimal(12,2), range_band int, rise_coef decimal(6,2)"
)


def test_empty_populations_keep_their_rows(spark):
    empty = spark.createDataFrame([], RECORD)
    sweep = ev.buy_fraction_sweep(empty).collect()
    assert len(sweep) == len(ev.FRACTION_GRID) and all(r["sessions"] == r["filled"] == 0 and r["mean_return"] is None for r in sweep)
    quantiles = ev.amplitude_quantiles(empty, empty).collect()
    assert [(r["p"], r["opening_amplitude"], r["real_amplitude"]) for r in quantiles] == [(p, None, None) for p in ev.QUANTILE_PROBES]


def test_fit_of_one_session_has_no_error(spark):
    row = ("A", DAY, Decimal(10), 1, None, None, None, Decimal(11), 4.37, Decimal("3.33"), 1, Decimal("0.70"))
    bands = spark.createDataFrame([(1, "RANGE", Decimal(1)), (2, "RANGE", Decimal(2))], "band_id int, kind string, coefficient decimal(6,2)")
    fit = {r["band_id"]: r for r in ev.fit_range_coefficients(spark.createDataFrame([row], RECORD), bands).collect()}
    assert fit[1]["sessions"] == 1 and fit[1]["rmse_after"] < 1e-12 < fit[1]["rmse_before"]
    assert fit[2]["sessions"] == 0 and fit[2]["rmse_after"] is None
