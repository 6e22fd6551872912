-- uses: held_move_alerts, opening_plunge
a AS (
  SELECT symbol, ts FROM held_move_alerts
  UNION SELECT symbol, ts FROM opening_plunge WHERE alert
),
r AS (SELECT DISTINCT recipient FROM recipients WHERE route = 'alert')
SELECT a.symbol, l.name, r.recipient, a.ts
FROM a CROSS JOIN r LEFT JOIN listings l ON l.symbol = a.symbol
