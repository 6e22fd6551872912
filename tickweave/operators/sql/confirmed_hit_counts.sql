-- uses: early_exit_return, session_record_merge
SELECT e.trade_date, count(*) AS sessions,
  count(*) FILTER (WHERE e.forty_trend = 1 AND r.trend = 1 AND r.close > r.open) AS up_hits,
  count(*) FILTER (WHERE e.forty_trend = 0 AND r.trend = -1 AND r.close < r.open) AS down_hits
FROM early_exit_return e JOIN session_record_merge r USING (symbol, trade_date)
GROUP BY e.trade_date
