"""Alert routing on a made-up held position with two plunge minutes."""

import datetime as dt

import pytest

from tests.synthetic import DAYS, bar, daily, minute, write_tables
from tickweave.plans import batch


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    day = DAYS[1]
    pxs = {"09:31": "10.00", "09:32": "9.80", "09:33": "9.60", "09:34": "9.60"}
    rows = [bar("600001", minute(day, t), p, p, p, p) for t, p in pxs.items()]
    # Made-up recipients: two on the alert list (one listed twice), one digest.
    recipients = [("desk-a", "alert"), ("desk-b", "alert"), ("desk-b", "alert"), ("desk-c", "digest")]
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("routing")),
        daily_bars=[daily("600001", DAYS[0], 10, 10, 10, 10, 10)],
        minute_bars=rows,
        watchlist=[("600001", None, None, True, None, None, dt.datetime(2025, 1, 1))],
        listings=[("600001", "测试", "XSHG")],
        recipients=recipients,
    )


def test_held_plunges_alert(spark, market):
    kinds = sorted((r.ts.strftime("%H:%M"), r.kind) for r in batch.held_move_alerts(spark, market).collect())
    assert kinds == [("09:32", "plunge"), ("09:33", "plunge")]


def test_route_to_each_alert_recipient(spark, market):
    rows = sorted((r.recipient, r.ts.strftime("%H:%M"), r.name) for r in batch.route_alerts(spark, market).collect())
    assert rows == [
        ("desk-a", "09:32", "测试"),
        ("desk-a", "09:33", "测试"),
        ("desk-b", "09:32", "测试"),
        ("desk-b", "09:33", "测试"),
    ]


def test_first_alert_only(spark, market):
    rows = sorted((r.recipient, r.ts.strftime("%H:%M")) for r in batch.route_alerts(spark, market, first_only=True).collect())
    assert rows == [("desk-a", "09:32"), ("desk-b", "09:32")]
