-- uses: session_record_merge
SELECT r.symbol, r.trade_date, r.trend, 100.0 * (CAST(r.close AS DOUBLE) - r.buy_point) / CAST(r.prev_close AS DOUBLE) AS ret
FROM session_record_merge r
WHERE r.close IS NOT NULL AND r.buy_point IS NOT NULL AND r.open IS NOT NULL
  AND (r.trend > 0) = (r.close > r.open)
  AND EXISTS (SELECT 1 FROM clean b WHERE b.symbol = r.symbol AND b.trade_date = r.trade_date
              AND strftime(b.ts, '%H:%M:%S') > '10:00:00' AND CAST(b.low AS DOUBLE) < r.buy_point)
