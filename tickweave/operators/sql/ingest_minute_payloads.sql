p AS (SELECT request_id, symbol, requested_at, string_split(body, chr(10)) AS lines FROM bar_payloads WHERE kind = '1m'),
l AS (
  SELECT request_id, symbol, requested_at, unnest(lines) AS raw, unnest(generate_series(1, len(lines))) AS n FROM p
),
f AS (
  SELECT request_id, symbol, requested_at, string_split(regexp_replace(raw, chr(13) || '$', ''), ',') AS fs
  FROM l WHERE n > 1 AND trim(regexp_replace(raw, chr(13) || '$', '')) <> ''
),
v AS (
  SELECT request_id, symbol, requested_at,
    CASE WHEN regexp_full_match(trim(fs[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(trim(fs[1]) AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(trim(fs[2]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[2]) AS DECIMAL(12, 2)) END AS open,
    CASE WHEN regexp_full_match(trim(fs[3]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[3]) AS DECIMAL(12, 2)) END AS close,
    CASE WHEN regexp_full_match(trim(fs[4]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[4]) AS DECIMAL(12, 2)) END AS high,
    CASE WHEN regexp_full_match(trim(fs[5]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[5]) AS DECIMAL(12, 2)) END AS low,
    CASE WHEN regexp_full_match(trim(fs[6]), '[0-9]+') THEN TRY_CAST(trim(fs[6]) AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(trim(fs[7]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[7]) AS DECIMAL(20, 2)) END AS turnover,
    len(fs) AS nf
  FROM f
),
ok AS (
  SELECT * FROM v
  WHERE nf = 7 AND ts IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND volume IS NOT NULL AND high >= low
),
mark AS (SELECT symbol, max(ts) AS m FROM minute_bars GROUP BY symbol),
newer AS (
  SELECT ok.* FROM ok LEFT JOIN mark USING (symbol) WHERE mark.m IS NULL OR ok.ts > mark.m
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY requested_at DESC, request_id DESC) AS rn FROM newer
)
SELECT symbol, ts, open, close, high, low, volume, turnover, request_id FROM best WHERE rn = 1
