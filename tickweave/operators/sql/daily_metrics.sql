SELECT symbol, trade_date, day_idx, open, high, low, close, prev_close,
       CASE WHEN prev_close <> 0 THEN 100.0 * CAST(high - low AS DOUBLE) / CAST(prev_close AS DOUBLE) END AS amplitude,
       CASE WHEN prev_close <> 0 THEN 100.0 * CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END AS pct_change
FROM dly
