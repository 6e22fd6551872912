last AS (
  SELECT symbol, close, prev_close FROM (
    SELECT symbol, close, prev_close,
      row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, open DESC, high DESC, low DESC, close DESC, prev_close DESC) AS rn
    FROM daily_bars) WHERE rn = 1
)
SELECT l.symbol, l.name, l.exchange, last.close AS last_price, last.prev_close
FROM listings l LEFT JOIN last ON last.symbol = l.symbol
WHERE l.symbol NOT LIKE '688%'
