-- uses: session_record_merge
SELECT symbol, trade_date, trend, close > open AS up_day, open, close
FROM session_record_merge WHERE close IS NOT NULL AND open IS NOT NULL
