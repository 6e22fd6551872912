prev_chg AS (SELECT x.d, y.symbol, y.close AS pclose, y.prev_close AS pp FROM prev_day x JOIN dly y ON y.trade_date = x.pd),
f AS (SELECT symbol, trade_date, open AS o1, low AS l1 FROM priced WHERE hms = '09:31:00'),
b AS (
  SELECT p.symbol, p.ts, p.low, p.high, p.prev_close, f.o1, f.l1, CAST(p.prev_close * 100 AS BIGINT) AS pc,
         10000 * CAST((f.o1 - p.prev_close) * 100 AS BIGINT) AS onum,
         10000 * CAST((p.high - f.o1) * 100 AS BIGINT) AS hnum
  FROM priced p JOIN f USING (symbol, trade_date)
  JOIN prev_chg g ON g.symbol = p.symbol AND g.d = p.trade_date
  WHERE g.pp > 0 AND g.pclose > g.pp AND p.hms <= '10:10:00' AND p.prev_close > 0
)
SELECT symbol, ts, (hnum // pc + CASE WHEN 2 * (hnum % pc) >= pc THEN 1 ELSE 0 END) / 100.0 AS rise_pct
FROM b
WHERE 100 * (low - o1) > 3 * prev_close
  AND (onum < 0 OR onum // pc + CASE WHEN 2 * (onum % pc) >= pc THEN 1 ELSE 0 END < 300)
  AND 100 * (low - prev_close) > -8 * prev_close AND l1 >= 1.5
