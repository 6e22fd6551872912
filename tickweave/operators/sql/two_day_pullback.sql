SELECT d0.symbol, d0.trade_date,
  round(100 * CAST(d1.high - d0.close AS DECIMAL(18, 2)) / CAST(d0.prev_close AS DECIMAL(18, 2)), 2) AS score
FROM dly d0 JOIN dly d1 ON d1.symbol = d0.symbol AND d1.day_idx = d0.day_idx - 1
WHERE d0.prev_close > 0 AND 100 * (d0.close - d0.prev_close) > -18 * d0.prev_close
  AND 100 * (d1.high - d0.close) > 10 * d0.prev_close AND d0.symbol NOT LIKE '68%'
