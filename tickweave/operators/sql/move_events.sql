-- uses: minute_bar_features
h AS (SELECT symbol, bool_or(coalesce(held, false)) AS held FROM watchlist GROUP BY symbol),
e AS (
  SELECT f.*, coalesce(h.held, false) AS held_flag,
    100 * abs(mnum_c) AS mn, sign(mnum_c) AS ms,
    10000 * abs(CAST(f.close * 100 AS BIGINT) - pc) AS cn, sign(CAST(f.close * 100 AS BIGINT) - pc) AS cs
  FROM minute_bar_features f LEFT JOIN h USING (symbol)
  WHERE mnum_c >= pc OR mnum_c <= -pc
),
r AS (
  SELECT *,
    ms * (mn // pc + CASE WHEN 2 * (mn % pc) > pc THEN 1 WHEN 2 * (mn % pc) = pc THEN (mn // pc) % 2 ELSE 0 END) / 100.0 AS mv_r,
    cs * (cn // pc + CASE WHEN 2 * (cn % pc) > pc THEN 1 WHEN 2 * (cn % pc) = pc THEN (cn // pc) % 2 ELSE 0 END) / 100.0 AS ch_r
  FROM e
)
SELECT symbol, ts, trade_date, surge_count, plunge_count,
  CASE WHEN mnum_c >= pc THEN mv_r END AS rise_pct,
  CASE WHEN mnum_c <= -pc THEN mv_r END AS fall_pct,
  ch_r AS pct_change, held_flag AS held
FROM r
