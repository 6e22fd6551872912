SELECT trade_date, day_idx FROM cal
