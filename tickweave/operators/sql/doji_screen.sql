SELECT symbol, trade_date FROM dly
WHERE prev_close > 0 AND 100 * (high - low) > 6 * prev_close AND abs(100 * (close - open)) < 2 * prev_close
  AND symbol NOT LIKE '68%'
