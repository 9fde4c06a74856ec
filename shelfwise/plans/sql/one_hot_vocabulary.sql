SELECT source_column, value, source_column || '_' || value AS indicator_name,
  CAST(row_number() OVER (PARTITION BY source_column ORDER BY value) AS INTEGER) AS position,
  count(*) OVER (PARTITION BY lower(source_column || '_' || value)) > 1 AS clashes
FROM (
  SELECT DISTINCT 'seasonality_factors' AS source_column, seasonality_factors AS value FROM features WHERE seasonality_factors IS NOT NULL
  UNION SELECT DISTINCT 'external_factors', external_factors FROM features WHERE external_factors IS NOT NULL
  UNION SELECT DISTINCT 'demand_trend', demand_trend FROM features WHERE demand_trend IS NOT NULL
  UNION SELECT DISTINCT 'customer_segments', customer_segments FROM features WHERE customer_segments IS NOT NULL
)
