-- uses: forecast_sessions, correct_forecasts, session_record_merge, trend_hit_rate, amplitude_error, filled_buy_return
days AS (SELECT trade_date, count(*) AS forecasts FROM forecast_sessions GROUP BY trade_date)
SELECT d.trade_date, d.forecasts,
  (SELECT count(*) FROM correct_forecasts c WHERE c.trade_date = d.trade_date AND c.revised = 1) AS flipped,
  (SELECT count(*) FROM session_record_merge r WHERE r.trade_date = d.trade_date AND r.close IS NOT NULL) AS scored,
  h.up_hits + h.down_hits AS hits, h.hit_rate,
  (SELECT avg(abs(e.error)) FROM amplitude_error e WHERE e.trade_date = d.trade_date) AS mean_abs_error,
  (SELECT avg(f.ret) FROM filled_buy_return f WHERE f.trade_date = d.trade_date) AS mean_filled_return
FROM days d LEFT JOIN trend_hit_rate h ON h.trade_date = d.trade_date
