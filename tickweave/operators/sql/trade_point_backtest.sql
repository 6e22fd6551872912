-- uses: forecast_sessions, close_sessions
entry AS (
  SELECT f.symbol, f.trade_date, f.trend, f.buy_point, f.sell_point, min(b.ts) AS entry_ts
  FROM forecast_sessions f JOIN priced b USING (symbol, trade_date)
  WHERE f.buy_point > 0 AND f.buy_point < f.sell_point
    AND b.hms > '09:42:00' AND b.hms < '14:59:00' AND CAST(b.low AS DOUBLE) <= f.buy_point
  GROUP BY ALL
),
target AS (
  SELECT e.symbol, e.trade_date, min(b.ts) AS target_ts
  FROM entry e JOIN priced b USING (symbol, trade_date)
  WHERE b.ts > e.entry_ts AND b.hms <= '14:59:00' AND CAST(b.high AS DOUBLE) >= e.sell_point
  GROUP BY ALL
),
sold AS (
  SELECT e.*, coalesce(t.target_ts, e.trade_date + INTERVAL '14 hours 59 minutes') AS exit_ts,
         CASE WHEN t.target_ts IS NULL THEN CAST(c.close AS DOUBLE) ELSE e.sell_point END AS exit_price,
         t.target_ts IS NOT NULL AS target_hit
  FROM entry e JOIN close_sessions c USING (symbol, trade_date) LEFT JOIN target t USING (symbol, trade_date)
)
SELECT symbol, trade_date, trend, buy_point, sell_point, entry_ts, exit_ts, exit_price, target_hit,
       100 * (exit_price - buy_point) / buy_point AS ret
FROM sold
