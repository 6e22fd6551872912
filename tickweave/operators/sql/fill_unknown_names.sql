SELECT symbol, coalesce(name, '未知') AS name, note, held, added_at FROM watchlist
