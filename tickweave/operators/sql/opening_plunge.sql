prev_chg AS (SELECT x.d, y.symbol, y.close AS pclose, y.prev_close AS pp FROM prev_day x JOIN dly y ON y.trade_date = x.pd),
f AS (SELECT symbol, trade_date, open AS o1, low AS l1, close AS c1 FROM priced WHERE hms = '09:31:00'),
b AS (
  SELECT p.symbol, p.ts, p.low, p.prev_close, f.o1, f.l1, f.c1,
         CAST(p.prev_close * 100 AS BIGINT) AS pc, 10000 * CAST((f.o1 - p.low) * 100 AS BIGINT) AS mnum
  FROM priced p JOIN f USING (symbol, trade_date)
  JOIN prev_chg g ON g.symbol = p.symbol AND g.d = p.trade_date
  WHERE g.pp > 0 AND g.pclose > g.pp AND p.hms <= '10:00:00' AND p.prev_close > 0
),
q AS (
  SELECT *, mnum // pc + CASE WHEN 2 * (mnum % pc) >= pc THEN 1 ELSE 0 END AS drop_q,
         100 * (c1 - prev_close) > CAST(9.5 AS DECIMAL(2, 1)) * prev_close AS near
  FROM b
  WHERE 100 * (low - o1) < -3 * prev_close AND 100 * (low - prev_close) > -8 * prev_close AND l1 >= 1.5
)
SELECT symbol, ts, -drop_q / 100.0 AS drop_pct, near AS alert FROM q WHERE NOT near OR drop_q > 480
