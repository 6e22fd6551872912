win AS (SELECT * FROM priced WHERE hms BETWEEN '09:30:00' AND '09:42:00'),
agg AS (
  SELECT symbol, trade_date, max(prev_close) AS P, max(high) AS H, min(low) AS L,
         count(*) FILTER (WHERE open <= close) AS up_bars
  FROM win GROUP BY symbol, trade_date
),
th AS (SELECT w.symbol, w.trade_date, max(w.ts) AS t FROM win w JOIN agg a USING (symbol, trade_date)
       WHERE w.high = a.H GROUP BY w.symbol, w.trade_date),
tl AS (SELECT w.symbol, w.trade_date, max(w.ts) AS t FROM win w JOIN agg a USING (symbol, trade_date)
       WHERE w.low = a.L GROUP BY w.symbol, w.trade_date),
firsts AS (SELECT symbol, trade_date, open AS o1 FROM priced WHERE hms = '09:31:00'),
r AS (
  SELECT a.*, f.o1, CASE WHEN th.t > tl.t THEN 1 ELSE -1 END AS trend, abs(a.up_bars - 6) AS deviation,
         CAST((a.H - a.L) * 100 AS BIGINT) * 10000 AS n, CAST(a.P * 100 AS BIGINT) AS pc
  FROM agg a JOIN th USING (symbol, trade_date) JOIN tl USING (symbol, trade_date)
  JOIN firsts f USING (symbol, trade_date)
),
amp AS (
  SELECT *, CAST(n // pc + CASE WHEN 2 * (n % pc) > pc THEN 1 WHEN 2 * (n % pc) = pc THEN (n // pc) % 2 ELSE 0 END
                 AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS amp
  FROM r
),
coef AS (
  SELECT a.*,
    (SELECT b.coefficient FROM ratio_bands b WHERE b.kind = 'RANGE' AND b.min_value <= a.amp AND a.amp <= b.max_value
     ORDER BY b.band_id LIMIT 1) AS rc,
    (SELECT b.coefficient FROM ratio_bands b WHERE b.kind = 'RISE_NUM' AND b.min_value <= a.deviation
       AND a.deviation <= b.max_value ORDER BY b.band_id LIMIT 1) AS rr
  FROM amp a
),
pa AS (
  SELECT *, CAST(0.7 AS DECIMAL(2, 1)) * amp * rc + CAST(0.3 AS DECIMAL(2, 1)) * rr AS A,
         P * CASE WHEN symbol LIKE '300%' THEN CAST(1.2 AS DECIMAL(2, 1)) ELSE CAST(1.1 AS DECIMAL(2, 1)) END AS up_lim,
         P * CASE WHEN symbol LIKE '300%' THEN CAST(0.8 AS DECIMAL(2, 1)) ELSE CAST(0.9 AS DECIMAL(2, 1)) END AS down_lim
  FROM coef
),
band AS (
  SELECT *, P * A * CAST(0.01 AS DECIMAL(3, 2)) AS mv FROM pa
),
b2 AS (
  SELECT *,
    CASE WHEN trend = 1 THEN L ELSE CASE WHEN H - mv < down_lim THEN down_lim ELSE H - mv END END AS pl,
    CASE WHEN trend = 1 THEN CASE WHEN L + mv > up_lim THEN up_lim ELSE L + mv END ELSE H END AS ph,
    CASE WHEN trend = 1 THEN L + mv > up_lim ELSE H - mv < down_lim END AS clamped
  FROM band
),
b3 AS (
  SELECT *, ph - pl AS span,
    CASE WHEN clamped THEN 100 * (ph - pl) >= 8 * P ELSE A >= 8 END AS wide
  FROM b2
)
SELECT symbol, trade_date, P AS prev_close, o1 AS open, trend,
       CAST(amp AS DOUBLE) AS amplitude, CAST(deviation AS INTEGER) AS deviation,
       CASE WHEN A IS NULL THEN NULL WHEN clamped THEN 100.0 * CAST(span AS DOUBLE) / CAST(P AS DOUBLE)
            ELSE CAST(A AS DOUBLE) END AS pred_amplitude,
       CASE WHEN A IS NOT NULL THEN CAST(pl AS DOUBLE) END AS pred_low,
       CASE WHEN A IS NOT NULL THEN CAST(ph AS DOUBLE) END AS pred_high,
       CASE WHEN A IS NULL THEN NULL
            WHEN trend = 1 THEN CAST(L + CASE WHEN wide THEN 0.40 ELSE 0.25 END * span AS DOUBLE)
            ELSE CAST(H - CASE WHEN wide THEN 0.91 ELSE 0.89 END * span AS DOUBLE) END AS buy_point,
       CASE WHEN A IS NULL THEN NULL
            WHEN trend = 1 THEN CAST(L + CASE WHEN wide THEN 0.85 ELSE 0.90 END * span AS DOUBLE)
            ELSE CAST(H - CASE WHEN wide THEN 0.20 ELSE 0.26 END * span AS DOUBLE) END AS sell_point
FROM b3
