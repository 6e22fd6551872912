strong AS (
  SELECT symbol, trade_date, day_idx FROM dly
  WHERE prev_close > 0 AND 100 * (close - prev_close) > 9 * prev_close AND symbol NOT LIKE '688%'
),
brk AS (
  -- latest trading day at or before each strong day on which the symbol was not strong
  SELECT s.symbol, s.trade_date, s.day_idx,
    (SELECT max(c.day_idx) FROM cal c WHERE c.day_idx <= s.day_idx
       AND NOT EXISTS (SELECT 1 FROM strong t WHERE t.symbol = s.symbol AND t.day_idx = c.day_idx)) AS last_break
  FROM strong s
)
SELECT symbol, trade_date, CAST(least(day_idx - coalesce(last_break, 0), 20) AS INTEGER) AS streak FROM brk
