-- uses: session_record_merge
SELECT symbol, trade_date, pred_amplitude, real_amplitude,
  CASE WHEN pred_amplitude + real_amplitude <> 0
       THEN 10.0 * (pred_amplitude - real_amplitude) / (pred_amplitude + real_amplitude) END AS error
FROM session_record_merge
WHERE close IS NOT NULL AND pred_amplitude IS NOT NULL AND real_amplitude IS NOT NULL
