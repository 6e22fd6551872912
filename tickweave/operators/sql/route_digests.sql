-- uses: weakest_digest
r AS (SELECT DISTINCT recipient, route FROM recipients)
SELECT d.ts, d.digest, r.recipient, 'digest' AS route
FROM weakest_digest d JOIN r ON r.route = 'digest'
WHERE length(d.digest) > 6 AND length(d.digest) < 20 AND minute(d.ts) % 3 = 2
UNION ALL
SELECT d.ts, d.digest, r.recipient, 'alert' AS route
FROM weakest_digest d JOIN r ON r.route = 'alert'
WHERE length(d.digest) = 6
