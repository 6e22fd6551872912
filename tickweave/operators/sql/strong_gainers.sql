SELECT symbol, trade_date, 100.0 * CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) AS pct_change
FROM dly
WHERE prev_close > 0 AND 100 * (close - prev_close) > 9 * prev_close AND symbol NOT LIKE '68%'
