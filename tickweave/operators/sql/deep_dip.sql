SELECT symbol, ts, 100.0 * CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) AS pct_change
FROM priced WHERE prev_close > 0 AND 100 * (close - prev_close) <= -6 * prev_close
