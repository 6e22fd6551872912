-- uses: session_record_merge
SELECT symbol, trade_date, buy_point, 100.0 * (CAST(close AS DOUBLE) - buy_point) / buy_point AS ret
FROM session_record_merge
WHERE close IS NOT NULL AND trend = 1 AND buy_point IS NOT NULL AND CAST(low AS DOUBLE) < buy_point
