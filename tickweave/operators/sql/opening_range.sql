win AS (SELECT * FROM priced WHERE hms BETWEEN '09:30:00' AND '09:42:00'),
agg AS (
  SELECT symbol, trade_date, max(prev_close) AS prev_close, max(high) AS high, min(low) AS low,
         count(*) FILTER (WHERE open <= close) AS up_bars
  FROM win GROUP BY symbol, trade_date
),
th AS (SELECT w.symbol, w.trade_date, max(w.ts) AS t FROM win w JOIN agg a USING (symbol, trade_date)
       WHERE w.high = a.high GROUP BY w.symbol, w.trade_date),
tl AS (SELECT w.symbol, w.trade_date, max(w.ts) AS t FROM win w JOIN agg a USING (symbol, trade_date)
       WHERE w.low = a.low GROUP BY w.symbol, w.trade_date),
firsts AS (SELECT symbol, trade_date FROM priced WHERE hms = '09:31:00'),
r AS (
  SELECT a.*, CASE WHEN th.t > tl.t THEN 1 ELSE -1 END AS trend,
         CAST((a.high - a.low) * 100 AS BIGINT) * 10000 AS n, CAST(a.prev_close * 100 AS BIGINT) AS pc
  FROM agg a JOIN th USING (symbol, trade_date) JOIN tl USING (symbol, trade_date)
  JOIN firsts USING (symbol, trade_date)
)
SELECT symbol, trade_date, prev_close, high, low,
       (n // pc + CASE WHEN 2 * (n % pc) > pc THEN 1 WHEN 2 * (n % pc) = pc THEN (n // pc) % 2 ELSE 0 END) / 100.0
         AS amplitude,
       CAST(up_bars AS INTEGER) AS up_bars, CAST(abs(up_bars - 6) AS INTEGER) AS deviation, trend
FROM r
