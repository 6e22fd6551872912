-- uses: session_record_merge
filled AS (
  SELECT r.* FROM session_record_merge r
  WHERE r.buy_point IS NOT NULL AND EXISTS (
    SELECT 1 FROM clean b WHERE b.symbol = r.symbol AND b.trade_date = r.trade_date
      AND strftime(b.ts, '%H:%M:%S') BETWEEN '10:00:00' AND '15:00:00' AND CAST(b.low AS DOUBLE) < r.buy_point)
)
SELECT b.symbol, b.ts, f.trend, f.buy_point, b.close, f.pred_amplitude,
  100.0 * (CAST(b.close AS DOUBLE) - f.buy_point) / CAST(f.prev_close AS DOUBLE) AS ret
FROM filled f JOIN clean b ON b.symbol = f.symbol AND b.trade_date = f.trade_date
WHERE strftime(b.ts, '%H:%M:%S') > '10:00:00' AND CAST(b.close AS DOUBLE) > f.pred_low
