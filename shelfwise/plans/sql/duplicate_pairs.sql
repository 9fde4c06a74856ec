SELECT 'inventory_monitoring' AS table_name, product_id, store_id, count(*) AS row_count
FROM inventory_monitoring GROUP BY product_id, store_id HAVING count(*) > 1
UNION ALL
SELECT 'pricing_optimization', product_id, store_id, count(*)
FROM pricing_optimization GROUP BY product_id, store_id HAVING count(*) > 1
