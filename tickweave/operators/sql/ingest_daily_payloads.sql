p AS (SELECT request_id, symbol, requested_at, string_split(body, chr(10)) AS lines FROM bar_payloads WHERE kind = '1d'),
l AS (
  SELECT request_id, symbol, requested_at, unnest(lines) AS raw, unnest(generate_series(1, len(lines))) AS n FROM p
),
f AS (
  SELECT request_id, symbol, requested_at, string_split(regexp_replace(raw, chr(13) || '$', ''), ',') AS fs
  FROM l WHERE n > 1 AND trim(regexp_replace(raw, chr(13) || '$', '')) <> ''
),
v AS (
  SELECT request_id, symbol, requested_at, len(fs) AS nf,
    CASE WHEN regexp_full_match(trim(fs[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(fs[1]) AS DATE) END AS trade_date,
    CASE WHEN regexp_full_match(trim(fs[2]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[2]) AS DECIMAL(12, 2)) END AS open,
    CASE WHEN regexp_full_match(trim(fs[3]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[3]) AS DECIMAL(12, 2)) END AS close,
    CASE WHEN regexp_full_match(trim(fs[4]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[4]) AS DECIMAL(12, 2)) END AS high,
    CASE WHEN regexp_full_match(trim(fs[5]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[5]) AS DECIMAL(12, 2)) END AS low,
    CASE WHEN len(fs) = 11 THEN CAST(0 AS DECIMAL(12, 2))
         WHEN regexp_full_match(trim(fs[12]), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fs[12]) AS DECIMAL(12, 2)) END AS prev_close
  FROM f
),
on_d AS (SELECT max(trade_date) AS d FROM cal),
ok AS (
  SELECT v.* FROM v JOIN on_d ON v.trade_date = on_d.d
  WHERE nf IN (11, 12) AND open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND prev_close IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.symbol = v.symbol AND b.trade_date = v.trade_date)
),
best AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, request_id DESC) AS rn FROM ok)
SELECT symbol, trade_date, open, high, low, close, prev_close,
  CASE WHEN prev_close <> 0 THEN 100.0 * CAST(high - low AS DOUBLE) / CAST(prev_close AS DOUBLE) END AS amplitude,
  CASE WHEN prev_close <> 0 THEN 100.0 * CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END AS pct_change
FROM best WHERE rn = 1
