"""The live tick works on days that neither the calendar nor the store has."""

import datetime as dt

import pytest

from tests.synthetic import DAYS, bar, daily, minute, write_tables
from tickweave.plans import batch


@pytest.mark.parametrize("ahead", [1, 40, 400])
def test_payload_past_the_calendar_keeps_its_previous_close(spark, tmp_path, ahead):
    # Made-up response with two bars.
    day = DAYS[-1] + dt.timedelta(days=ahead)
    body = f"time,open,close,high,low,volume,money\n{day} 09:31:00,10.00,10.10,10.10,10.00,100,1010.00\n{day} 09:32:00,10.10,10.20,10.20,10.10,100,1020.00"
    tables = write_tables(
        spark,
        str(tmp_path),
        daily_bars=[daily("600001", DAYS[-1], 10, 10, 10, 10, 10)],
        minute_bars=[bar("600001", minute(DAYS[-1], "09:31"), 10, 10, 10, 10)],
        watchlist=[("600001", None, None, False, None, None, dt.datetime(2025, 1, 1))],
        bar_payloads=[(1, "600001", "1m", minute(day, "09:33"), body)],
    )
    rows = batch.live_minute_tick(spark, tables).orderBy("ts").collect()
    assert [r["ts"] for r in rows] == [minute(day, "09:31"), minute(day, "09:32")]
