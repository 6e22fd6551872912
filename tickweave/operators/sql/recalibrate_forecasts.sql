-- uses: forecast_sessions, correct_forecasts
cur AS (
  SELECT f.symbol, f.trade_date, f.prev_close AS P,
    coalesce(c.trend, f.trend) AS trend,
    CASE WHEN c.revised IS NOT NULL THEN c.pred_amplitude ELSE f.pred_amplitude END AS A
  FROM forecast_sessions f LEFT JOIN correct_forecasts c USING (symbol, trade_date)
),
hr AS (
  SELECT symbol, trade_date, max(high) AS H, min(low) AS L FROM priced
  WHERE hms BETWEEN '09:30:00' AND '10:30:00' GROUP BY symbol, trade_date
),
x AS (
  SELECT cur.*, hr.H, hr.L, CAST((hr.H - hr.L) * 100 AS BIGINT) * 10000 AS n, CAST(cur.P * 100 AS BIGINT) AS pc
  FROM cur JOIN hr USING (symbol, trade_date)
),
y AS (
  SELECT *, CAST(n // pc + CASE WHEN 2 * (n % pc) > pc THEN 1 WHEN 2 * (n % pc) = pc THEN (n // pc) % 2 ELSE 0 END
                 AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS amp
  FROM x
),
z AS (
  SELECT *, amp * P * CAST(0.01 AS DECIMAL(3, 2)) AS span,
         H = L AND 100 * (L - P) > 9 * P AS locked
  FROM y WHERE A IS NOT NULL AND A <= 7 AND abs(A - CAST(amp AS DOUBLE)) > 1.5
)
SELECT symbol, trade_date, trend, A AS pred_amplitude, CAST(amp AS DOUBLE) AS window_amplitude,
  CAST(L AS DOUBLE) AS pred_low, CAST(H AS DOUBLE) AS pred_high,
  CAST(CASE WHEN locked THEN H WHEN trend = 1 THEN L + 0.3 * span ELSE H - 0.8 * span END AS DOUBLE) AS buy_point,
  CAST(CASE WHEN locked THEN H WHEN trend = 1 THEN L + 0.9 * span ELSE H - 0.2 * span END AS DOUBLE) AS sell_point,
  1 AS revised
FROM z
