-- uses: opening_range, close_sessions
locked AS (SELECT * FROM opening_range WHERE high = low AND 100 * (high - prev_close) > 9 * prev_close),
breaks AS (
  SELECT l.symbol, l.trade_date, min(b.ts) AS first_break
  FROM locked l JOIN priced b USING (symbol, trade_date)
  WHERE b.hms > '09:42:00' AND b.low < l.high
  GROUP BY ALL
)
SELECT l.symbol, l.trade_date, l.prev_close, 1 AS trend, 0.0 AS pred_amplitude, l.high AS pred_low, l.high AS pred_high,
       l.high AS buy_point, l.high AS sell_point, b.first_break, c.close = l.high AS held
FROM locked l LEFT JOIN breaks b USING (symbol, trade_date) LEFT JOIN close_sessions c USING (symbol, trade_date)
