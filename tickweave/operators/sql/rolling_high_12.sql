SELECT a.symbol, a.trade_date,
  (SELECT max(b.high) FROM dly b WHERE b.symbol = a.symbol AND b.day_idx BETWEEN a.day_idx - 11 AND a.day_idx) AS high12,
  (SELECT max(b.high) FROM dly b WHERE b.symbol = a.symbol AND b.day_idx BETWEEN a.day_idx - 11 AND a.day_idx - 1)
    AS high12_prior
FROM dly a
