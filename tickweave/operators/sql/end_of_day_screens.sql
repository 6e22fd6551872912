-- uses: three_rising_days, strong_gainers, limit_up_streaks, two_day_pullback, doji_screen, deep_retracement
on_d AS (SELECT max(trade_date) AS d FROM cal),
picks AS (
  SELECT symbol, trade_date, 1 AS screen, CAST(NULL AS DOUBLE) AS score FROM three_rising_days
  UNION ALL SELECT symbol, trade_date, 2, NULL FROM strong_gainers
  UNION ALL SELECT symbol, trade_date, 3, CAST(streak AS DOUBLE) FROM limit_up_streaks
  UNION ALL SELECT symbol, trade_date, 4, CAST(score AS DOUBLE) FROM two_day_pullback
  UNION ALL SELECT symbol, trade_date, 5, NULL FROM doji_screen
  UNION ALL SELECT symbol, trade_date, 6, CAST(score AS DOUBLE) FROM deep_retracement
)
SELECT p.symbol, p.trade_date, p.screen, l.name, p.score
FROM picks p JOIN on_d ON p.trade_date = on_d.d LEFT JOIN listings l USING (symbol)
