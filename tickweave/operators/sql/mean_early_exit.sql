-- uses: early_exit_return
SELECT trade_date, count(*) FILTER (WHERE forty_trend = 0) AS sessions,
  sum(exit_return) FILTER (WHERE forty_trend = 0) / nullif(count(*) FILTER (WHERE forty_trend = 0), 0) AS mean_exit_return
FROM early_exit_return GROUP BY trade_date
