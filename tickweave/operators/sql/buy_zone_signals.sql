-- uses: forecast_sessions
SELECT b.symbol, b.ts,
  CASE WHEN CAST(b.low AS DOUBLE) <= f.pred_low THEN 'best' ELSE 'good' END AS zone,
  b.low, f.buy_point, f.pred_low, f.pred_amplitude
FROM forecast_sessions f JOIN clean b ON b.symbol = f.symbol AND b.trade_date = f.trade_date
WHERE f.pred_low IS NOT NULL AND f.buy_point IS NOT NULL AND strftime(b.ts, '%H:%M:%S') > '09:41:00'
  AND (CAST(b.low AS DOUBLE) <= f.pred_low OR (f.pred_low < CAST(b.low AS DOUBLE) AND CAST(b.low AS DOUBLE) <= f.buy_point))
