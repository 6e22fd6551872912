SELECT symbol,
  CASE WHEN exchange IS NOT NULL AND length(trim(exchange)) > 0 THEN symbol || '.' || upper(trim(exchange))
       WHEN symbol LIKE '00%' THEN symbol || '.XSHE' ELSE symbol || '.XSHG' END AS qualified
FROM listings
