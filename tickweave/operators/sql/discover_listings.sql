cand AS (
  SELECT '00' || lpad(CAST(i AS VARCHAR), 4, '0') AS symbol FROM range(3000, 6000) t(i)
  UNION ALL SELECT '300' || lpad(CAST(i AS VARCHAR), 3, '0') FROM range(300, 999) t(i)
  UNION ALL SELECT '60' || lpad(CAST(i AS VARCHAR), 4, '0') FROM range(1000, 6000) t(i)
  UNION ALL SELECT '688' || lpad(CAST(i AS VARCHAR), 3, '0') FROM range(0, 999) t(i)
),
on_d AS (SELECT max(trade_date) AS d FROM cal)
SELECT c.symbol, '未知' AS name, CASE WHEN c.symbol LIKE '00%' THEN 'XSHE' ELSE 'XSHG' END AS exchange
FROM cand c
WHERE EXISTS (SELECT 1 FROM daily_bars b, on_d WHERE b.symbol = c.symbol AND b.trade_date = on_d.d)
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.symbol = c.symbol)
