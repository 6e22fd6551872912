latest AS (
  SELECT symbol, name, note, held FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY added_at DESC, name DESC NULLS LAST, note DESC NULLS LAST,
                                 held DESC NULLS LAST, last_price DESC NULLS LAST, prev_close DESC NULLS LAST) AS rn
    FROM watchlist) WHERE rn = 1
),
prior AS (
  SELECT y.symbol, y.day_idx + 1 AS next_idx, y.close AS prev_close,
    (SELECT max(b.high) FROM dly b WHERE b.symbol = y.symbol AND b.day_idx BETWEEN y.day_idx - 10 AND y.day_idx) AS high12
  FROM dly y WHERE y.symbol IN (SELECT symbol FROM watchlist)
)
SELECT p.symbol, c.trade_date, l.name, p.prev_close, p.high12, l.note, l.held
FROM prior p JOIN cal c ON c.day_idx = p.next_idx JOIN latest l ON l.symbol = p.symbol
