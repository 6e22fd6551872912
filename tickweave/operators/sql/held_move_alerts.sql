-- uses: minute_bar_features
h AS (SELECT symbol FROM watchlist GROUP BY symbol HAVING bool_or(coalesce(held, false)))
SELECT f.symbol, f.ts,
  CASE WHEN f.mnum_c >= f.pc AND f.surge_count > 1 AND 100 * (CAST(f.close * 100 AS BIGINT) - f.pc) < 3 * f.pc THEN 'surge'
       ELSE 'plunge' END AS kind
FROM minute_bar_features f JOIN h USING (symbol)
WHERE (f.mnum_c >= f.pc AND f.surge_count > 1 AND 100 * (CAST(f.close * 100 AS BIGINT) - f.pc) < 3 * f.pc)
   OR f.mnum_c <= -f.pc
