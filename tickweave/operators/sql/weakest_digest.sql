-- uses: weakest_watched, minute_bar_features
moved AS (
  SELECT w.ts, w.rank, w.symbol FROM weakest_watched w
  JOIN minute_bar_features f ON f.symbol = w.symbol AND f.ts = w.ts
  WHERE f.surge_count > 0 OR f.plunge_count > 0
),
lists AS (SELECT ts, list(symbol ORDER BY rank) AS syms FROM moved GROUP BY ts)
SELECT ts, array_to_string(list_slice(syms, 1, 3), '') AS digest, CAST(len(list_slice(syms, 1, 3)) AS INTEGER) AS symbols
FROM lists
