"""Parameter sets of the forecasting rules.

``LIVE`` is the intraday job, ``REPLAY`` the whole-market replay and
``SINGLE`` the single-symbol study.  A profile only changes constants; it never
limits which symbols are processed.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    # Opening window, bar times inclusive, and the session's first bar.
    window_start: str = "09:30"
    window_end: str = "09:42"
    first_bar: str = "09:31"
    # Expected number of up bars in the window; deviation = |up_bars - centre|.
    up_centre: int = 6
    # Which bar stands for a repeated extreme ('last' or 'first'), and whether
    # the trend is up when the high's bar is at or after (True) or strictly
    # after (False) the low's bar.
    extreme: str = "last"
    up_if_same_time: bool = False
    # 20 % limits for '300' codes when True; 10 % for every code otherwise.
    board_limits: bool = True
    # Buy / sell fractions of the band: (normal, wide) for each trend.
    up_fractions: tuple = (("0.25", "0.90"), ("0.40", "0.85"))
    down_fractions: tuple = (("0.89", "0.26"), ("0.91", "0.20"))
    wide_amplitude: str = "8"
    # Reversal check windows and rule ('live' or 'single').
    window_a: tuple = ("09:30", "10:00")
    window_b: tuple = ("10:01", "10:30")
    reversal_rule: str = "live"
    reversal_count: int = 15
    reprice_up: tuple = ("0.25", "0.90")
    reprice_down: tuple = ("0.90", "0.25")
    # When repricing a session flat over both windows, force trend 1 and A 0.
    reprice_flat_up: bool = True


LIVE = Profile(name="live")

REPLAY = Profile(
    name="replay",
    window_end="09:40",
    up_centre=15,
    up_if_same_time=True,
    board_limits=False,
    up_fractions=(("0.25", "0.90"), ("0.25", "0.90")),
    down_fractions=(("0.89", "0.26"), ("0.89", "0.26")),
    reprice_flat_up=False,
)

SINGLE = Profile(
    name="single",
    window_end="10:00",
    up_centre=15,
    extreme="first",
    up_if_same_time=True,
    board_limits=False,
    up_fractions=(("0.25", "0.90"), ("0.25", "0.90")),
    down_fractions=(("0.90", "0.25"), ("0.90", "0.25")),
    window_a=("09:30", "10:01"),
    window_b=("10:00", "10:30"),
    reversal_rule="single",
    reprice_flat_up=False,
)

PROFILES = {p.name: p for p in (LIVE, REPLAY, SINGLE)}
