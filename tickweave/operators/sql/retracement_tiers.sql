h AS (
  SELECT a.symbol, a.trade_date,
    (SELECT max(b.high) FROM dly b WHERE b.symbol = a.symbol AND b.day_idx BETWEEN a.day_idx - 11 AND a.day_idx - 1) AS h12
  FROM dly a
),
f AS (SELECT symbol, trade_date, open AS o1 FROM clean WHERE strftime(ts, '%H:%M:%S') = '09:31:00'),
x AS (
  SELECT c.symbol, c.ts, c.low, f.o1, h.h12
  FROM clean c JOIN f USING (symbol, trade_date) JOIN h USING (symbol, trade_date)
  WHERE h.h12 IS NOT NULL AND strftime(c.ts, '%H:%M:%S') > '09:31:00'
)
SELECT symbol, ts, 1 AS tier, CAST(low AS DOUBLE) / CAST(h12 AS DOUBLE) AS low_ratio, CAST(o1 AS DOUBLE) / CAST(h12 AS DOUBLE) AS open_ratio
FROM x WHERE 100 * o1 > CAST(0.76 AS DECIMAL(3, 2)) * 100 * h12 AND 1000 * low < 752 * h12
UNION ALL
SELECT symbol, ts, 2, CAST(low AS DOUBLE) / CAST(h12 AS DOUBLE), CAST(o1 AS DOUBLE) / CAST(h12 AS DOUBLE)
FROM x WHERE 100 * o1 < 75 * h12 AND 1000 * low < 708 * h12
UNION ALL
SELECT symbol, ts, 3, CAST(low AS DOUBLE) / CAST(h12 AS DOUBLE), CAST(o1 AS DOUBLE) / CAST(h12 AS DOUBLE)
FROM x WHERE 100 * low < 62 * h12
