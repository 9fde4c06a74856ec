,
scored AS (SELECT sales_quantity AS y, (SELECT avg(sales_quantity) FROM train) AS p FROM test WHERE sales_quantity IS NOT NULL)
SELECT 'mae' AS metric, avg(abs(y - p)) AS value, count(*) AS rows FROM scored
UNION ALL SELECT 'rmse', sqrt(avg((y - p) * (y - p))), count(*) FROM scored
UNION ALL SELECT 'mape', 100 * avg(abs((y - p) / y)), count(*) FROM scored WHERE y <> 0
UNION ALL SELECT 'wape', CASE WHEN sum(abs(y)) <> 0 THEN 100 * sum(abs(y - p)) / sum(abs(y)) END, count(*) FROM scored
