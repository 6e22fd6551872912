-- uses: steady_trend, pullback_then_hold
on_d AS (SELECT max(trade_date) AS d FROM cal),
s AS (SELECT symbol FROM steady_trend, on_d WHERE trade_date = on_d.d),
p AS (SELECT symbol FROM pullback_then_hold, on_d WHERE trade_date = on_d.d),
u AS (
  SELECT symbol, bool_or(src = 1) AS st, bool_or(src = 2) AS pb FROM (
    SELECT symbol, 1 AS src FROM s UNION ALL SELECT symbol, 2 FROM p) GROUP BY symbol
)
SELECT u.symbol, coalesce(l.name, '未知') AS name,
  CASE WHEN st AND pb THEN 'both' WHEN st THEN 'steady' ELSE 'pullback' END AS source
FROM u LEFT JOIN listings l USING (symbol)
WHERE u.symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
