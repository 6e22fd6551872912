s AS (SELECT DISTINCT symbol, trade_date FROM clean),
f AS (SELECT symbol, trade_date, open, low, close FROM clean WHERE strftime(ts, '%H:%M:%S') = '09:31:00')
SELECT s.symbol, s.trade_date, f.open, f.low AS o1_low, f.close AS o1_close
FROM s LEFT JOIN f ON f.symbol = s.symbol AND f.trade_date = s.trade_date
