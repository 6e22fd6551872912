-- uses: session_record_merge
SELECT b.symbol, b.trade_date, b.ts, 100.0 * (CAST(r.close AS DOUBLE) - r.buy_point) / r.buy_point AS ret
FROM session_record_merge r JOIN clean b ON b.symbol = r.symbol AND b.trade_date = r.trade_date
WHERE r.close IS NOT NULL AND r.trend = 1 AND r.buy_point IS NOT NULL AND CAST(r.low AS DOUBLE) <= r.buy_point
  AND strftime(b.ts, '%H:%M:%S') > '10:00:00' AND b.low = r.low
