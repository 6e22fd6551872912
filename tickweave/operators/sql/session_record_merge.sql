-- uses: forecast_sessions, correct_forecasts, close_sessions
SELECT f.symbol, f.trade_date, f.prev_close, f.open,
  CASE WHEN c.revised = 1 THEN c.trend ELSE f.trend END AS trend,
  CASE WHEN c.revised = 1 THEN c.pred_amplitude ELSE f.pred_amplitude END AS pred_amplitude,
  CASE WHEN c.revised = 1 THEN c.pred_low ELSE f.pred_low END AS pred_low,
  CASE WHEN c.revised = 1 THEN c.pred_high ELSE f.pred_high END AS pred_high,
  CASE WHEN c.revised = 1 THEN c.buy_point ELSE f.buy_point END AS buy_point,
  CASE WHEN c.revised = 1 THEN c.sell_point ELSE f.sell_point END AS sell_point,
  c.revised, s.low, s.high, s.close, s.real_amplitude
FROM forecast_sessions f
LEFT JOIN correct_forecasts c USING (symbol, trade_date)
LEFT JOIN close_sessions s USING (symbol, trade_date)
