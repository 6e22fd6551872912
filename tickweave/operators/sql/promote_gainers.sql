on_d AS (SELECT max(trade_date) AS d FROM cal)
SELECT l.symbol, coalesce(l.name, '未知') AS name,
  100.0 * CAST(y.close - y.prev_close AS DOUBLE) / CAST(y.prev_close AS DOUBLE) AS pct_change
FROM dly y JOIN on_d ON y.trade_date = on_d.d JOIN listings l ON l.symbol = y.symbol
WHERE y.prev_close > 0 AND 100 * (y.close - y.prev_close) > 11 * y.prev_close AND y.symbol NOT LIKE '68%'
  AND y.symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
