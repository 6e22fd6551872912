-- uses: close_sessions
latest AS (
  SELECT symbol, last_price, prev_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY added_at DESC, name DESC NULLS LAST, note DESC NULLS LAST,
                                 held DESC NULLS LAST, last_price DESC NULLS LAST, prev_close DESC NULLS LAST) AS rn
    FROM watchlist) WHERE rn = 1
),
lastclose AS (
  SELECT symbol, trade_date, close, prev_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM close_sessions) WHERE rn = 1
)
SELECT l.symbol, coalesce(c.close, CASE WHEN c.symbol IS NULL THEN l.last_price END) AS last_price,
  CASE WHEN c.symbol IS NOT NULL THEN c.prev_close ELSE l.prev_close END AS prev_close, c.trade_date AS as_of
FROM latest l LEFT JOIN lastclose c USING (symbol)
