b AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM cal),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date FROM b)
SELECT d.trade_date, c.trade_date IS NOT NULL AS is_trading FROM d LEFT JOIN cal c ON c.trade_date = d.trade_date
