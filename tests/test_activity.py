"""Nine-day activity statistics and the active promotion, recomputed with
exact fractions from the daily rows."""

from fractions import Fraction

import pytest

from tests.conftest import data_root
from tickweave.plans import batch
from tickweave.plans.market import Market


def round_away(q: Fraction, places: int = 2) -> Fraction:
    scale = 10**places
    n = abs(q) * scale
    whole = n.numerator // n.denominator
    if n - whole >= Fraction(1, 2):
        whole += 1
    return Fraction(whole if q >= 0 else -whole, scale)


def exact_stats(m: Market):
    rows = m.daily.select("symbol", "day_idx", "trade_date", "open", "high", "low", "close", "prev_close").collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, {})[r.day_idx] = r
    out = {}
    for sym, bars in by_symbol.items():
        for d, r in bars.items():
            window = [bars[k] for k in range(d - 8, d + 1) if k in bars]
            amps = [
                Fraction(b.high - b.low) * 100 / Fraction(b.prev_close)
                for b in window
                if b.prev_close is not None and b.prev_close != 0
            ]
            mean = round_away(sum(amps) / len(amps)) if amps else None
            ups = sum(1 for b in window if b.close > b.open)
            out[(sym, r.trade_date)] = (None if mean is None else float(mean), ups, len(window))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_stats_exact(spark, folder):
    m = Market(spark, str(data_root() / folder))
    want = exact_stats(m)
    got = {(r.symbol, r.trade_date): (r.mean_amplitude, r.up_days, r.bars) for r in m.activity.collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promote_active_ranks_before_dropping(spark, folder):
    base = str(data_root() / folder)
    m = Market(spark, base)
    stats = exact_stats(m)
    last = max(d for _, d in stats)
    listed = {r.symbol: r.name for r in m.data.listings.collect()}
    watched = {r.symbol for r in m.data.watchlist.collect()}
    cands = [
        (mean, sym, ups)
        for (sym, d), (mean, ups, _) in stats.items()
        if d == last and sym in listed and mean is not None and mean > 5 and ups > 5
    ]
    cands.sort(key=lambda x: (-x[0], x[1]))
    want = sorted(
        (sym, listed[sym] if listed[sym] is not None else "未知", mean, ups)
        for mean, sym, ups in cands[:30]
        if not sym.startswith("68") and sym not in watched
    )
    got = sorted(tuple(r) for r in batch.promote_active(spark, base).collect())
    assert got == want
