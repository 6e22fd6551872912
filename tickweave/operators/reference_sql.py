"""Reference SQL: an independent statement, in DuckDB's dialect, of what some
jobs return.  It is written with self-joins and integer or cross-multiplied
arithmetic where the jobs use windows and decimals, so the two do not share
mistakes.  Tests run both over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "tickweave.operators.sql"
SHARED = "market_views"

REFERENCE_QUERIES = (
    "build_trade_calendar",
    "daily_metrics",
    "price_limits",
    "rolling_high_12",
    "clean_minute_bars",
    "minute_bar_audit",
    "session_open_price",
    "close_sessions",
    "minute_bar_features",
    "deep_dip",
    "intraday_drawdown",
    "opening_range",
    "forecast_sessions",
    "three_rising_days",
    "strong_gainers",
    "limit_up_streaks",
    "two_day_pullback",
    "doji_screen",
    "steady_trend",
    "retracement_tiers",
    "opening_plunge",
    "opening_surge",
    "weakest_watched",
    "deep_retracement",
    "pullback_then_hold",
    "weak_to_strong",
    "promote_gainers",
    "qualified_symbols",
    "recent_trading_days",
    "flag_trading_days",
    "missing_daily_bars",
    "replay_universe",
    "discover_listings",
    "fill_unknown_names",
    "watchlist_doji",
    "ingest_minute_payloads",
    "ingest_daily_payloads",
    "correct_forecasts",
    "session_record_merge",
    "amplitude_error",
    "filled_buy_return",
    "trend_hit_rate",
    "buy_point_return",
    "late_low_return",
    "band_breaks",
    "trend_outcomes",
    "correct_trend_return",
    "early_exit_return",
    "mean_early_exit",
    "confirmed_hit_counts",
    "running_return",
    "replay_scorecard",
    "buy_fraction_sweep",
    "buy_point_touches",
    "buy_zone_signals",
    "recalibrate_forecasts",
    "open_watch_sessions",
    "refresh_watchlist_prices",
    "watched_steady_matches",
    "add_screened_to_watchlist",
    "end_of_day_screens",
    "move_events",
    "held_move_alerts",
    "weakest_digest",
    "route_digests",
    "route_alerts",
    "trade_point_backtest",
    "locked_open_forecasts",
    "adjusted_daily_bars",
)


def _text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(body: str) -> list[str]:
    """Names listed on a leading ``-- uses: a, b`` line of a query file."""
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- uses:"):
        return [x.strip() for x in first.split(":", 1)[1].split(",") if x.strip()]
    return []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _ctes(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ctes(dep, seen)
            seen.append(dep)


def _as_statement(body: str) -> str:
    return body if body.upper().startswith("SELECT") else f"WITH {body}"


def reference_sql(name: str) -> str:
    """Full statement for ``name`` over views named after the tables.  A
    query file may start with ``-- uses: other, ...``; those queries are
    included first as CTEs named after them."""
    parts = [_strip_comments(_text(SHARED))]
    deps: list[str] = []
    _ctes(name, deps)
    for dep in deps:
        parts.append(f"{dep} AS ({_as_statement(_strip_comments(_text(dep)))})")
    body = _strip_comments(_text(name))
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + ",\n".join(parts) + joiner + body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_QUERIES}
