SELECT symbol, ts, trade_date, open, close, high, low, volume, turnover, prev_close FROM clean
