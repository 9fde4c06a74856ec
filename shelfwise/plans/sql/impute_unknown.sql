SELECT 'seasonality_factors' AS column_name, count(*) FILTER (WHERE seasonality_factors IS NULL) AS filled FROM demand
UNION ALL
SELECT 'external_factors', count(*) FILTER (WHERE external_factors IS NULL) FROM demand
