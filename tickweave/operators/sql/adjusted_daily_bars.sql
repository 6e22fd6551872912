-- uses: daily_metrics
upto AS (SELECT * FROM daily_metrics WHERE trade_date <= (SELECT max(trade_date) FROM trade_days)),
before AS (
  SELECT b.symbol, b.trade_date, max(a.trade_date) AS earlier
  FROM upto b JOIN upto a ON a.symbol = b.symbol AND a.trade_date < b.trade_date
  GROUP BY ALL
),
steps AS (
  SELECT b.symbol, b.trade_date,
         CASE WHEN u.prev_close <> 0 AND a.close <> 0 THEN CAST(u.prev_close AS DOUBLE) / CAST(a.close AS DOUBLE) ELSE 1 END AS step
  FROM before b JOIN upto u USING (symbol, trade_date)
  JOIN upto a ON a.symbol = b.symbol AND a.trade_date = b.earlier
),
factors AS (
  SELECT u.symbol, u.trade_date, coalesce(product(s.step), 1) AS factor
  FROM upto u LEFT JOIN steps s ON s.symbol = u.symbol AND s.trade_date > u.trade_date
  GROUP BY ALL
)
SELECT symbol, trade_date, factor, open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close
FROM upto JOIN factors USING (symbol, trade_date)
