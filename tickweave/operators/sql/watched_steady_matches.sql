-- uses: steady_trend
SELECT w.symbol, bool_or(coalesce(w.held, false)) AS held
FROM watchlist w
WHERE w.symbol IN (SELECT symbol FROM steady_trend WHERE trade_date = (SELECT max(trade_date) FROM cal))
GROUP BY w.symbol
