h AS (
  SELECT a.*, (SELECT max(b.high) FROM dly b WHERE b.symbol = a.symbol AND b.day_idx BETWEEN a.day_idx - 11 AND a.day_idx)
    AS h12
  FROM dly a
),
x AS (
  SELECT *, CAST(close * 100 AS BIGINT) * 100 AS cnum, CAST(h12 * 100 AS BIGINT) AS hc FROM h
  WHERE 100 * low < 76 * h12 AND high > 2 AND prev_close > 0
    AND 100 * (close - prev_close) > CASE WHEN symbol LIKE '30%' THEN -13 ELSE CAST(-9.5 AS DECIMAL(3, 1)) END * prev_close
    AND symbol NOT LIKE '68%'
)
SELECT symbol, trade_date, (cnum // hc + CASE WHEN 2 * (cnum % hc) >= hc THEN 1 ELSE 0 END) / 100.0 AS score FROM x
