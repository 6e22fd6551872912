on_d AS (SELECT max(trade_date) AS d FROM cal)
SELECT l.symbol, on_d.d AS trade_date
FROM (SELECT DISTINCT symbol FROM listings) l CROSS JOIN on_d
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.symbol = l.symbol AND b.trade_date = on_d.d)
