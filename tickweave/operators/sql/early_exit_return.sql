-- uses: session_record_merge
w AS (SELECT * FROM priced WHERE hms BETWEEN '09:30:00' AND '09:40:00'),
ext AS (SELECT symbol, trade_date, max(high) AS h, min(low) AS l FROM w GROUP BY symbol, trade_date),
th AS (SELECT w.symbol, w.trade_date, max(w.ts) AS t FROM w JOIN ext USING (symbol, trade_date) WHERE w.high = ext.h
       GROUP BY w.symbol, w.trade_date),
tl AS (SELECT w.symbol, w.trade_date, max(w.ts) AS t FROM w JOIN ext USING (symbol, trade_date) WHERE w.low = ext.l
       GROUP BY w.symbol, w.trade_date),
call_bar AS (SELECT symbol, trade_date, close AS at_close FROM priced WHERE hms = '09:40:00')
SELECT r.symbol, r.trade_date, CASE WHEN th.t >= tl.t THEN 1 ELSE 0 END AS forty_trend,
  100.0 * CAST(call_bar.at_close - r.close AS DOUBLE) / CAST(r.prev_close AS DOUBLE) AS exit_return
FROM session_record_merge r
JOIN call_bar USING (symbol, trade_date) JOIN th USING (symbol, trade_date) JOIN tl USING (symbol, trade_date)
WHERE r.close IS NOT NULL
