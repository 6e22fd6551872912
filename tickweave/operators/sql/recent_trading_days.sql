SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date DESC) - 1 AS INTEGER) AS back
FROM cal QUALIFY back < 12
