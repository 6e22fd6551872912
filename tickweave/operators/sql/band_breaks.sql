-- uses: session_record_merge
SELECT b.symbol, b.ts, b.low, b.close, r.buy_point, r.pred_low, r.pred_amplitude
FROM session_record_merge r JOIN clean b ON b.symbol = r.symbol AND b.trade_date = r.trade_date
WHERE strftime(b.ts, '%H:%M:%S') > '11:00:00' AND CAST(b.low AS DOUBLE) < r.buy_point AND r.pred_amplitude > 5
  AND CAST(b.close AS DOUBLE) < r.pred_low
