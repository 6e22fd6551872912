"""tickweave: equity market analytics on Spark DataFrames.

Minute and daily bars go in; intraday features, alerts, session forecasts,
end-of-day screens, watchlist upkeep and forecast scorecards come out, for
every symbol and trading day in one lazy plan.
"""

__version__ = "0.1.0"
