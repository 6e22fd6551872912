ph AS (
  SELECT a.symbol, a.ts, a.low, a.prev_close,
    (SELECT max(b.high) FROM priced b WHERE b.symbol = a.symbol AND b.trade_date = a.trade_date AND b.ts < a.ts)
      AS prior_high
  FROM priced a
)
SELECT symbol, ts, prior_high, 100.0 * CAST(prior_high - low AS DOUBLE) / CAST(prev_close AS DOUBLE) AS drawdown_pct
FROM ph WHERE prev_close > 0 AND 100 * (prior_high - low) > 13 * prev_close
