a AS (SELECT symbol, prev_close AS pa FROM dly WHERE day_idx = 1 AND prev_close <> 0),
x AS (
  SELECT d0.symbol, d0.trade_date, d0.open, d0.close, d0.prev_close, a.pa
  FROM dly d0
  JOIN dly d1 ON d1.symbol = d0.symbol AND d1.day_idx = d0.day_idx - 1
  JOIN dly d2 ON d2.symbol = d0.symbol AND d2.day_idx = d0.day_idx - 2
  JOIN dly d3 ON d3.symbol = d0.symbol AND d3.day_idx = d0.day_idx - 3
  JOIN a ON a.symbol = d0.symbol
  WHERE d0.prev_close > 0 AND d1.prev_close > 0 AND d2.prev_close > 0 AND d3.prev_close > 0
    AND 100 * (d0.close - d0.prev_close) > -2 * d0.prev_close
    AND 100 * (d1.close - d1.prev_close) > -3 * d1.prev_close
    AND 100 * (d2.close - d2.prev_close) > -4 * d2.prev_close
    AND 100 * (d3.close - d3.prev_close) > -5 * d3.prev_close
    AND 100 * (d1.high - d1.low) >= 3 * d1.prev_close AND 100 * (d2.high - d2.low) >= 3 * d2.prev_close
    AND 100 * (d3.high - d3.low) >= 3 * d3.prev_close
    AND ((a.pa > 0 AND 100 * (d0.prev_close - a.pa) < -20 * a.pa) OR (a.pa < 0 AND 100 * (d0.prev_close - a.pa) > -20 * a.pa))
)
SELECT symbol, trade_date,
  100.0 * CAST(prev_close - pa AS DOUBLE) / CAST(pa AS DOUBLE) AS retrace,
  100.0 * CAST(open - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) AS gap,
  100.0 * CAST(close - open AS DOUBLE) / CAST(prev_close AS DOUBLE) AS body
FROM x
