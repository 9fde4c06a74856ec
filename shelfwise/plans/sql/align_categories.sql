SELECT feature, value,
  CASE WHEN train_rows > 0 THEN CAST(row_number() OVER (PARTITION BY feature ORDER BY train_rows = 0, value) - 1 AS INTEGER) END AS index,
  train_rows, test_rows
FROM (
  SELECT feature, value, count(*) FILTER (WHERE side = 'train') AS train_rows, count(*) FILTER (WHERE side = 'test') AS test_rows
  FROM (
    SELECT 'train' AS side, f.* FROM (UNPIVOT (SELECT seasonality_factors, external_factors, demand_trend, customer_segments FROM train)
      ON COLUMNS(*) INTO NAME feature VALUE value) f
    UNION ALL
    SELECT 'test', f.* FROM (UNPIVOT (SELECT seasonality_factors, external_factors, demand_trend, customer_segments FROM test)
      ON COLUMNS(*) INTO NAME feature VALUE value) f
  ) WHERE value IS NOT NULL
  GROUP BY feature, value
)
