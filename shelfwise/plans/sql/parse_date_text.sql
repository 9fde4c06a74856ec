SELECT 'date' AS source_column, date AS raw_text,
  CASE WHEN regexp_full_match(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d') AS DATE) END AS parsed,
  count(*) AS rows
FROM demand_forecasting GROUP BY date
UNION ALL
SELECT 'expiry_date', expiry_date,
  CASE WHEN regexp_full_match(trim(expiry_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(trim(expiry_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d') AS DATE) END,
  count(*)
FROM inventory_monitoring GROUP BY expiry_date
