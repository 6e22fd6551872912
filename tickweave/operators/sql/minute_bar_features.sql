f AS (
  SELECT p.*, (open + close + high + low) / 4 AS avg_raw
  FROM priced p
),
prev AS (
  SELECT a.symbol, a.ts,
    (SELECT max(b.ts) FROM f b WHERE b.symbol = a.symbol AND b.trade_date = a.trade_date AND b.ts < a.ts) AS pts
  FROM f a
),
mv AS (
  SELECT a.symbol, a.ts, a.trade_date, a.open, a.close, a.high, a.low, a.prev_close,
    CAST(a.open + a.close + a.high + a.low AS DECIMAL(18, 2)) AS s4,
    CAST(b.open + b.close + b.high + b.low AS DECIMAL(18, 2)) AS s4p, b.ts AS pts
  FROM f a JOIN prev p ON p.symbol = a.symbol AND p.ts = a.ts
  LEFT JOIN f b ON b.symbol = a.symbol AND b.ts = p.pts
),
mv2 AS (
  SELECT *,
    -- move >= 1  <=>  100*(s4 - s4p)/4 >= P  (first bar: 100*(close - open) >= P)
    CASE WHEN pts IS NULL THEN 100 * (close - open) ELSE 25 * (s4 - s4p) END AS mnum
  FROM mv
),
cnt AS (
  SELECT a.symbol, a.ts,
    (SELECT count(*) FROM mv2 b WHERE b.symbol = a.symbol AND b.trade_date = a.trade_date AND b.ts <= a.ts
       AND b.mnum >= b.prev_close) AS surge_count,
    (SELECT count(*) FROM mv2 b WHERE b.symbol = a.symbol AND b.trade_date = a.trade_date AND b.ts <= a.ts
       AND b.mnum <= -b.prev_close) AS plunge_count
  FROM mv2 a
)
SELECT m.symbol, m.ts, m.trade_date,
  (CAST(s4 * 100 AS BIGINT) // 4 + CASE WHEN CAST(s4 * 100 AS BIGINT) % 4 > 2 THEN 1
       WHEN CAST(s4 * 100 AS BIGINT) % 4 = 2 THEN (CAST(s4 * 100 AS BIGINT) // 4) % 2 ELSE 0 END) / 100.0 AS avg_price,
  100.0 * CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) AS pct_change,
  CAST(mnum AS DOUBLE) / CAST(prev_close AS DOUBLE) AS move_pct,
  CAST(c.surge_count AS INTEGER) AS surge_count, CAST(c.plunge_count AS INTEGER) AS plunge_count,
  CAST(mnum * 100 AS BIGINT) AS mnum_c, CAST(m.prev_close * 100 AS BIGINT) AS pc, m.close
FROM mv2 m JOIN cnt c ON c.symbol = m.symbol AND c.ts = m.ts
