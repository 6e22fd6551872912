SELECT d0.symbol, d0.trade_date
FROM dly d0
JOIN dly d1 ON d1.symbol = d0.symbol AND d1.day_idx = d0.day_idx - 1
JOIN dly d2 ON d2.symbol = d0.symbol AND d2.day_idx = d0.day_idx - 2
WHERE d0.close > d0.open AND d1.close > d1.open AND d2.close > d2.open
  AND d0.prev_close > 0 AND d1.prev_close > 0 AND d2.prev_close > 0
  AND 100 * (d0.high - d0.low) > 4 * d0.prev_close AND d0.high > 2
  AND 100 * (d1.high - d1.low) > 3 * d1.prev_close
  AND 100 * (d2.high - d2.low) > 4 * d2.prev_close AND 100 * (d2.close - d2.prev_close) < 8 * d2.prev_close
  AND d0.symbol NOT LIKE '68%'
