-- uses: forecast_sessions
t AS (
  SELECT b.symbol, b.trade_date, b.ts, b.low, f.trend, f.buy_point
  FROM forecast_sessions f JOIN clean b ON b.symbol = f.symbol AND b.trade_date = f.trade_date
  WHERE f.buy_point IS NOT NULL AND strftime(b.ts, '%H:%M:%S') >= '10:00:00' AND CAST(b.low AS DOUBLE) <= f.buy_point
),
firsts AS (SELECT symbol, trade_date, min(ts) AS first_touch FROM t GROUP BY symbol, trade_date)
SELECT t.symbol, t.trade_date, t.trend, t.buy_point, t.ts AS first_touch, t.low AS touch_low
FROM t JOIN firsts f ON f.symbol = t.symbol AND f.trade_date = t.trade_date AND f.first_touch = t.ts
