w AS (SELECT DISTINCT symbol FROM watchlist),
b AS (
  SELECT p.ts, p.symbol, 100.0 * CAST(p.low - p.prev_close AS DOUBLE) / CAST(p.prev_close AS DOUBLE) AS low_pct
  FROM priced p JOIN w USING (symbol) WHERE p.hms <= '09:42:00'
),
r AS (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY low_pct, symbol) AS rank FROM b)
SELECT ts, CAST(rank AS INTEGER) AS rank, symbol, low_pct FROM r WHERE rank <= 6
