"""One conditional aggregate per session for every session-level question.

The forecast, the 10:30 check, the close, the 09:40 call and the lows after
10:00 are all aggregates of one session's bars under different time
conditions.  Evaluating them together reads and shuffles the bars once: the
replay and scoring jobs then work on one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions.exprs import clock
from tickweave.operators.bars import close_aggs, closes_from_aggs, priced
from tickweave.operators.evaluation import call_aggs, lows_after_aggs
from tickweave.operators.forecast import (
    HOUR_COLUMNS,
    OPENING_AGG_NAMES,
    SESSION_KEYS,
    first_hour_aggs,
    opening_aggs,
    opening_from_aggs,
)
from tickweave.operators.profiles import LIVE, Profile


def session_summary(
    bars: DataFrame,
    profile: Profile = LIVE,
    close_time: str = "14:59",
    call_time: str = "09:40",
    fill_after: str = "10:00",
) -> DataFrame:
    """Per priced session: opening, first-hour, close, call and late-low aggregates."""
    t = clock(F.col("ts"))
    return priced(bars).groupBy(*SESSION_KEYS).agg(
        *opening_aggs(profile, t),
        *first_hour_aggs(profile, t),
        *close_aggs(t, close_time),
        *call_aggs(t, call_time),
        *lows_after_aggs(t, fill_after),
    )


def multi_profile_summary(
    bars: DataFrame,
    profiles,
    close_time: str = "14:59",
    call_time: str = "09:40",
    fill_after: str = "10:00",
) -> DataFrame:
    """``session_summary`` for several profiles in one pass: the
    profile-dependent aggregates are suffixed with ``__<profile name>``."""
    t = clock(F.col("ts"))
    per_profile = []
    names = [*OPENING_AGG_NAMES, *HOUR_COLUMNS]
    for p in profiles:
        for name, c in zip(names, [*opening_aggs(p, t), *first_hour_aggs(p, t)]):
            per_profile.append(c.alias(f"{name}__{p.name}"))
    return priced(bars).groupBy(*SESSION_KEYS).agg(
        *per_profile,
        *close_aggs(t, close_time),
        *call_aggs(t, call_time),
        *lows_after_aggs(t, fill_after),
    )


def profile_view(multi: DataFrame, profile: Profile) -> DataFrame:
    """One profile's columns of ``multi_profile_summary`` under the names of
    ``session_summary``."""
    suffix = f"__{profile.name}"
    cols = []
    for c in multi.columns:
        if c.endswith(suffix):
            cols.append(F.col(c).alias(c[: -len(suffix)]))
        elif "__" not in c:
            cols.append(F.col(c))
    return multi.select(*cols)


def opening_from_summary(summary: DataFrame, profile: Profile = LIVE) -> DataFrame:
    return opening_from_aggs(summary, profile)


def closes_from_summary(summary: DataFrame) -> DataFrame:
    return closes_from_aggs(summary)
