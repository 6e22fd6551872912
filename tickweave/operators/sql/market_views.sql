-- Shared definitions of the reference SQL: trading calendar, one daily bar per
-- (symbol, trading day), and the clean minute bars with previous close.
-- Exact rules use integer cents or cross-multiplication, never float division.
cal AS (
  SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS day_idx
  FROM (SELECT DISTINCT trade_date FROM trade_days WHERE trade_date IS NOT NULL)
),
dly AS (
  SELECT d.symbol, d.trade_date, c.day_idx, d.open, d.high, d.low, d.close, d.prev_close
  FROM (
    SELECT symbol, trade_date, open, high, low, close, prev_close,
           row_number() OVER (PARTITION BY symbol, trade_date
                              ORDER BY open DESC, high DESC, low DESC, close DESC, prev_close DESC) AS rn
    FROM daily_bars
  ) d JOIN cal c ON c.trade_date = d.trade_date
  WHERE d.rn = 1
),
bars AS (
  SELECT symbol, ts, CAST(ts AS DATE) AS trade_date, open, close, high, low, volume, turnover
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                 ORDER BY received_at DESC, open DESC, close DESC, high DESC, low DESC,
                                          volume DESC, turnover DESC) AS rn
    FROM minute_bars
    WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND high >= low
  ) WHERE rn = 1
),
prev_day AS (
  SELECT x.trade_date AS d, (SELECT max(c.trade_date) FROM cal c WHERE c.trade_date < x.trade_date) AS pd
  FROM (SELECT DISTINCT trade_date FROM bars) x
),
clean AS (
  SELECT b.*, y.close AS prev_close, y.high AS prev_high, y.low AS prev_low, y.prev_close AS prev_prev_close
  FROM bars b
  JOIN prev_day p ON p.d = b.trade_date
  LEFT JOIN dly y ON y.symbol = b.symbol AND y.trade_date = p.pd
),
priced AS (
  SELECT *, CAST(strftime(ts, '%H:%M:%S') AS VARCHAR) AS hms FROM clean
  WHERE prev_close IS NOT NULL AND prev_close <> 0
)
