"""The one-pass session record equals the stand-alone forecast, 10:30
correction and close jobs merged by key, for every profile."""

import pytest

from tests.conftest import data_root
from tickweave.operators import bars as bars_ops
from tickweave.operators import evaluation as eval_ops
from tickweave.operators import forecast as fc_ops
from tickweave.operators.profiles import PROFILES
from tickweave.plans.market import Market

POINTS = ["pred_amplitude", "pred_low", "pred_high", "buy_point", "sell_point"]


def by_key(df):
    return {(r.symbol, r.trade_date): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("profile", sorted(PROFILES))
def test_record_matches_standalone_stages(spark, folder, profile):
    p = PROFILES[profile]
    m = Market(spark, str(data_root() / folder))
    record = by_key(fc_ops.session_record_view(m.record(p)))
    forecast = by_key(fc_ops.forecast_view(m.forecast(p)))
    correction = by_key(fc_ops.correct_view(m.correction(p)))
    closes = by_key(bars_ops.close_sessions(m.bars))
    assert set(record) == set(forecast)
    for key, rec in record.items():
        corr = correction.get(key)
        source = corr if corr is not None and corr["revised"] == 1 else forecast[key]
        assert rec["trend"] == source["trend"], key
        for c in POINTS:
            assert rec[c] == source[c], (key, c)
        assert rec["revised"] == (corr["revised"] if corr else None)
        close = closes.get(key)
        assert rec["close"] == (close["close"] if close else None)
        assert rec["real_amplitude"] == (close["real_amplitude"] if close else None)
    if profile == "live":
        calls = by_key(eval_ops.early_call(m.bars))
        exits = by_key(eval_ops.early_exit_view(eval_ops.early_exit_return(m.record(p))))
        for key, row in exits.items():
            assert row["forty_trend"] == calls[key]["forty_trend"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_signal_feed_equals_signal_jobs(spark, folder):
    from tickweave.plans import batch

    m = Market(spark, str(data_root() / folder))
    cols = ["symbol", "ts", "kind", "value"]

    def key(rs):
        return sorted((r[0], r[1], r[2], None if r[3] is None else round(r[3], 9)) for r in rs)

    one = key(batch.signals_of(m).select(*cols).collect())
    parts = key(batch.signal_union(m).select(*cols).collect())
    assert len(one) > 0
    assert one == parts


def test_multi_profile_summary_equals_single_profile_passes(spark):
    from tickweave.operators import sessions as ses_ops

    m = Market(spark, str(data_root() / "sf0.01"))
    multi = ses_ops.multi_profile_summary(m.bars, list(PROFILES.values()))
    for name, p in PROFILES.items():
        one = ses_ops.session_summary(m.bars, p)
        view = ses_ops.profile_view(multi, p).select(*one.columns)
        assert sorted(map(tuple, view.collect())) == sorted(map(tuple, one.collect())), name
