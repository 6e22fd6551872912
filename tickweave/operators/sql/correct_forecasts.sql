-- uses: forecast_sessions
h AS (
  SELECT symbol, trade_date,
    max(high) FILTER (WHERE hms BETWEEN '09:30:00' AND '10:00:00') AS ha,
    min(low) FILTER (WHERE hms BETWEEN '09:30:00' AND '10:00:00') AS la,
    max(high) FILTER (WHERE hms BETWEEN '10:01:00' AND '10:30:00') AS hb,
    min(low) FILTER (WHERE hms BETWEEN '10:01:00' AND '10:30:00') AS lb,
    count(*) FILTER (WHERE hms BETWEEN '10:01:00' AND '10:30:00' AND close <= open) AS falls,
    count(*) FILTER (WHERE hms BETWEEN '10:01:00' AND '10:30:00' AND close >= open) AS rises,
    count(*) FILTER (WHERE hms BETWEEN '09:30:00' AND '10:00:00') AS na,
    count(*) FILTER (WHERE hms BETWEEN '10:01:00' AND '10:30:00') AS nb,
    max(high) FILTER (WHERE hms BETWEEN '09:30:00' AND '10:30:00') AS H,
    min(low) FILTER (WHERE hms BETWEEN '09:30:00' AND '10:30:00') AS L
  FROM priced GROUP BY symbol, trade_date
),
j AS (
  SELECT f.symbol, f.trade_date, f.prev_close AS P, f.trend AS f_trend, f.pred_amplitude AS f_a, f.pred_low AS f_pl,
    f.pred_high AS f_ph, f.buy_point AS f_buy, f.sell_point AS f_sell, h.H, h.L, h.falls, h.rises,
    CASE WHEN f.trend = 1 AND h.lb <= h.la AND (h.hb < h.ha OR h.falls >= 15) THEN -1
         WHEN f.trend = -1 AND h.hb >= h.ha AND (h.lb <= h.la OR h.rises >= 15) THEN 1 END AS flip_to,
    CAST((h.H - h.L) * 100 AS BIGINT) * 10000 AS n, CAST(f.prev_close * 100 AS BIGINT) AS pc
  FROM forecast_sessions f JOIN h USING (symbol, trade_date) WHERE h.na > 0 AND h.nb > 0
),
a AS (
  SELECT *, CAST(n // pc + CASE WHEN 2 * (n % pc) > pc THEN 1 WHEN 2 * (n % pc) = pc THEN (n // pc) % 2 ELSE 0 END
                 AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS amp2,
         CASE WHEN flip_to = -1 THEN falls ELSE rises END AS cnt
  FROM j
),
c AS (
  SELECT a.*,
    (SELECT b.coefficient FROM ratio_bands b WHERE b.kind = 'RANGE' AND b.min_value <= a.amp2 AND a.amp2 <= b.max_value
     ORDER BY b.band_id LIMIT 1) AS rc,
    (SELECT b.coefficient FROM ratio_bands b WHERE b.kind = 'RISE_NUM' AND b.min_value <= a.cnt AND a.cnt <= b.max_value
     ORDER BY b.band_id LIMIT 1) AS rr
  FROM a
),
d AS (
  SELECT *,
    CASE WHEN H = L THEN 1 ELSE flip_to END AS t2,
    CASE WHEN H = L THEN CAST(0 AS DECIMAL(18, 5))
         ELSE CAST(0.7 AS DECIMAL(2, 1)) * amp2 * rc + CAST(0.3 AS DECIMAL(2, 1)) * rr END AS A2
  FROM c
),
e AS (
  SELECT *, P * A2 * CAST(0.01 AS DECIMAL(3, 2)) AS mv,
         P * CAST(1.1 AS DECIMAL(2, 1)) AS up_lim, P * CAST(0.9 AS DECIMAL(2, 1)) AS down_lim
  FROM d
),
g AS (
  SELECT *,
    CASE WHEN t2 = 1 THEN L ELSE CASE WHEN H - mv < down_lim THEN down_lim ELSE H - mv END END AS pl,
    CASE WHEN t2 = 1 THEN CASE WHEN L + mv > up_lim THEN up_lim ELSE L + mv END ELSE H END AS ph,
    CASE WHEN t2 = 1 THEN L + mv > up_lim ELSE H - mv < down_lim END AS clamped
  FROM e
)
SELECT symbol, trade_date,
  CASE WHEN flip_to IS NULL THEN f_trend ELSE t2 END AS trend,
  CASE WHEN flip_to IS NULL THEN 0 ELSE 1 END AS revised,
  CASE WHEN flip_to IS NULL THEN f_a WHEN A2 IS NULL THEN NULL
       WHEN clamped THEN 100.0 * CAST(ph - pl AS DOUBLE) / CAST(P AS DOUBLE) ELSE CAST(A2 AS DOUBLE) END AS pred_amplitude,
  CASE WHEN flip_to IS NULL THEN f_pl WHEN A2 IS NULL THEN NULL ELSE CAST(pl AS DOUBLE) END AS pred_low,
  CASE WHEN flip_to IS NULL THEN f_ph WHEN A2 IS NULL THEN NULL ELSE CAST(ph AS DOUBLE) END AS pred_high,
  CASE WHEN flip_to IS NULL THEN f_buy WHEN A2 IS NULL THEN NULL
       WHEN t2 = 1 THEN CAST(L + 0.25 * (ph - pl) AS DOUBLE) ELSE CAST(H - 0.90 * (ph - pl) AS DOUBLE) END AS buy_point,
  CASE WHEN flip_to IS NULL THEN f_sell WHEN A2 IS NULL THEN NULL
       WHEN t2 = 1 THEN CAST(L + 0.90 * (ph - pl) AS DOUBLE) ELSE CAST(H - 0.25 * (ph - pl) AS DOUBLE) END AS sell_point
FROM g
