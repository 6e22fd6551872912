-- uses: session_record_merge
grid AS (SELECT CAST(i AS DECIMAL(4, 2)) / 100 AS f FROM range(5, 100, 5) t(i)),
s AS (SELECT * FROM session_record_merge WHERE close IS NOT NULL AND trend = 1 AND pred_low IS NOT NULL AND pred_high IS NOT NULL),
lows AS (SELECT symbol, trade_date, min(low) AS low_after FROM clean WHERE strftime(ts, '%H:%M:%S') > '10:00:00'
         GROUP BY symbol, trade_date),
x AS (
  SELECT g.f, s.*, l.low_after, s.pred_low + CAST(g.f AS DOUBLE) * (s.pred_high - s.pred_low) AS buy
  FROM s CROSS JOIN grid g LEFT JOIN lows l USING (symbol, trade_date)
)
SELECT CAST(f AS DOUBLE) AS fraction, count(*) AS sessions,
  count(*) FILTER (WHERE CAST(low_after AS DOUBLE) < buy) AS filled,
  avg(100.0 * (CAST(close AS DOUBLE) - buy) / CAST(prev_close AS DOUBLE)) FILTER (WHERE CAST(low_after AS DOUBLE) < buy)
    AS mean_return,
  (count(*) FILTER (WHERE CAST(low_after AS DOUBLE) < buy AND CAST(close AS DOUBLE) > buy))
    / nullif(count(*) FILTER (WHERE CAST(low_after AS DOUBLE) < buy), 0) AS win_share
FROM x GROUP BY f
