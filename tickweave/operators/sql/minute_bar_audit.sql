r AS (SELECT *, CAST(ts AS DATE) AS d, strftime(ts, '%H:%M:%S') AS hms FROM minute_bars),
versions AS (SELECT DISTINCT * FROM r),
per_bar AS (SELECT symbol, ts, count(*) AS v FROM versions GROUP BY symbol, ts),
per_day AS (
  SELECT d, count(*) AS rows,
    count(*) FILTER (WHERE open IS NULL OR close IS NULL OR high IS NULL OR low IS NULL OR high < low) AS invalid_rows,
    count(*) FILTER (WHERE CAST(received_at AS DATE) > d) AS late_rows
  FROM r GROUP BY d
),
sess AS (
  SELECT d, symbol, bool_or(hms = '09:31:00') AS h1, bool_or(hms = '14:59:00') AS h2 FROM r GROUP BY d, symbol
)
SELECT p.d AS trade_date, p.rows,
  (SELECT count(*) FROM per_bar b WHERE CAST(b.ts AS DATE) = p.d) AS bars,
  p.rows - (SELECT count(*) FROM versions v WHERE v.d = p.d) AS repeat_rows,
  (SELECT count(*) FROM per_bar b WHERE CAST(b.ts AS DATE) = p.d AND b.v >= 2) AS revised_bars,
  p.invalid_rows, p.late_rows,
  (SELECT count(*) FROM sess s WHERE s.d = p.d) AS sessions,
  (SELECT count(*) FROM sess s WHERE s.d = p.d AND NOT s.h1) AS missing_0931,
  (SELECT count(*) FROM sess s WHERE s.d = p.d AND NOT s.h2) AS missing_1459
FROM per_day p
