SELECT rows_per_pair, count(*) AS pairs
FROM (SELECT product_id, store_id, count(*) AS rows_per_pair FROM demand_forecasting GROUP BY ALL)
GROUP BY rows_per_pair
