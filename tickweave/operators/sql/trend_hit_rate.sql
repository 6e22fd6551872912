-- uses: session_record_merge
s AS (
  SELECT r.* FROM session_record_merge r
  WHERE r.close IS NOT NULL AND r.open IS NOT NULL
    AND EXISTS (SELECT 1 FROM clean b WHERE b.symbol = r.symbol AND b.trade_date = r.trade_date
                AND strftime(b.ts, '%H:%M:%S') = '09:40:00')
)
SELECT trade_date, count(*) AS sessions,
  count(*) FILTER (WHERE trend = 1 AND close > open) AS up_hits,
  count(*) FILTER (WHERE trend = -1 AND close < open) AS down_hits,
  (count(*) FILTER (WHERE trend = 1 AND close > open) + count(*) FILTER (WHERE trend = -1 AND close < open)) / count(*)
    AS hit_rate
FROM s GROUP BY trade_date
