agg AS (
  SELECT symbol, trade_date, max(prev_close) AS prev_close, min(low) AS low, max(high) AS high
  FROM priced GROUP BY symbol, trade_date
),
c AS (SELECT symbol, trade_date, close FROM priced WHERE hms = '14:59:00'),
r AS (
  SELECT a.*, c.close,
         CAST((high - low) * 100 AS BIGINT) * 10000 AS n, CAST(prev_close * 100 AS BIGINT) AS pc
  FROM agg a JOIN c USING (symbol, trade_date)
)
SELECT symbol, trade_date, prev_close, low, high, close,
       (n // pc + CASE WHEN 2 * (n % pc) > pc THEN 1 WHEN 2 * (n % pc) = pc THEN (n // pc) % 2 ELSE 0 END) / 100.0
         AS real_amplitude
FROM r
