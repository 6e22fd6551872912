"""Daily screens on hand-worked cases: streak runs and breaks, the streak
cap, a listing day with a zero previous close, and board exclusions."""

import datetime as dt

import pytest

from tests.synthetic import daily, write_tables
from tickweave.plans import batch

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(40)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    rows = []
    # Daily changes 10, 10, (no bar), 10, 9, 10 percent.
    for i, chg in enumerate([10, 10, None, 10, 9, 10]):
        if chg is not None:
            rows.append(daily("600100", DAYS[i], 10, 11, 10, 10 + chg / 10, 10))
    # 25 limit-up days in a row: the streak is capped at 20.
    for i in range(25):
        rows.append(daily("600200", DAYS[i], 10, 11, 10, 11, 10))
    # Listing day with previous close 0, then a normal day.
    rows.append(daily("600300", DAYS[0], 10, 11, 9, 11, 0))
    rows.append(daily("600300", DAYS[1], 11, 13, 11, 12.5, 11))
    # Boards: 688 is excluded from the streak screen, 689 is not; both are
    # excluded from the screens that drop the 68 prefix.
    rows.append(daily("688001", DAYS[0], 10, 11, 10, 11, 10))
    rows.append(daily("689001", DAYS[0], 10, 11, 10, 11, 10))
    return write_tables(spark, str(tmp_path_factory.mktemp("daily")), trade_days=[(d,) for d in DAYS], daily_bars=rows)


def test_streak_runs_and_breaks(spark, market):
    got = {(r.symbol, r.trade_date): r.streak for r in batch.limit_up_streaks(spark, market).collect()}
    assert [got.get(("600100", DAYS[i])) for i in range(6)] == [1, 2, None, 1, None, 1]


def test_streak_cap(spark, market):
    got = {r.trade_date: r.streak for r in batch.limit_up_streaks(spark, market).where("symbol = '600200'").collect()}
    assert [got[DAYS[i]] for i in (0, 18, 19, 20, 24)] == [1, 19, 20, 20, 20]


def test_zero_previous_close_has_no_metrics(spark, market):
    rows = {r.trade_date: r for r in batch.daily_metrics(spark, market).where("symbol = '600300'").collect()}
    assert rows[DAYS[0]].amplitude is None and rows[DAYS[0]].pct_change is None
    assert rows[DAYS[1]].pct_change == pytest.approx(100 * 1.5 / 11)


def test_board_exclusions(spark, market):
    streaks = {r.symbol for r in batch.limit_up_streaks(spark, market).collect()}
    gainers = {r.symbol for r in batch.strong_gainers(spark, market).collect()}
    assert "688001" not in streaks and "689001" in streaks
    assert "688001" not in gainers and "689001" not in gainers
