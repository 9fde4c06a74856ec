SELECT 'demand_forecasting' AS table_name, 'rows' AS "check", CAST(NULL AS VARCHAR) AS column_name, count(*) AS value, CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DATE) AS low, CAST(NULL AS DATE) AS high FROM demand
UNION ALL
SELECT 'demand_forecasting', 'columns', NULL, 11, NULL, NULL, NULL
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) AS v, count(*) FILTER (WHERE product_id IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'date', count(*) FILTER (WHERE date IS NULL) AS v, count(*) FILTER (WHERE date IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'store_id', count(*) FILTER (WHERE store_id IS NULL) AS v, count(*) FILTER (WHERE store_id IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'sales_quantity', count(*) FILTER (WHERE sales_quantity IS NULL) AS v, count(*) FILTER (WHERE sales_quantity IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'price', count(*) FILTER (WHERE price IS NULL) AS v, count(*) FILTER (WHERE price IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'promotions', count(*) FILTER (WHERE promotions IS NULL) AS v, count(*) FILTER (WHERE promotions IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'seasonality_factors', count(*) FILTER (WHERE seasonality_factors IS NULL) AS v, count(*) FILTER (WHERE seasonality_factors IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'external_factors', count(*) FILTER (WHERE external_factors IS NULL) AS v, count(*) FILTER (WHERE external_factors IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'demand_trend', count(*) FILTER (WHERE demand_trend IS NULL) AS v, count(*) FILTER (WHERE demand_trend IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'customer_segments', count(*) FILTER (WHERE customer_segments IS NULL) AS v, count(*) FILTER (WHERE customer_segments IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'null', 'received_at', count(*) FILTER (WHERE received_at IS NULL) AS v, count(*) FILTER (WHERE received_at IS NULL) / count(*), NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT 'demand_forecasting', 'duplicates', NULL, (SELECT count(*) FROM demand) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand)), NULL, NULL, NULL
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'negative', 'product_id', count(*) FILTER (WHERE product_id < 0) AS v, NULL, NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'negative', 'store_id', count(*) FILTER (WHERE store_id < 0) AS v, NULL, NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'negative', 'sales_quantity', count(*) FILTER (WHERE sales_quantity < 0) AS v, NULL, NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'demand_forecasting', 'negative', 'price', count(*) FILTER (WHERE price < 0) AS v, NULL, NULL, NULL FROM demand) WHERE v > 0
UNION ALL
SELECT 'demand_forecasting', 'date_range', 'date', NULL, NULL, min(date), max(date) FROM demand
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'rows' AS "check", CAST(NULL AS VARCHAR) AS column_name, count(*) AS value, CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DATE) AS low, CAST(NULL AS DATE) AS high FROM inventory
UNION ALL
SELECT 'inventory_monitoring', 'columns', NULL, 9, NULL, NULL, NULL
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) AS v, count(*) FILTER (WHERE product_id IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'store_id', count(*) FILTER (WHERE store_id IS NULL) AS v, count(*) FILTER (WHERE store_id IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'stock_levels', count(*) FILTER (WHERE stock_levels IS NULL) AS v, count(*) FILTER (WHERE stock_levels IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'supplier_lead_time_days', count(*) FILTER (WHERE supplier_lead_time_days IS NULL) AS v, count(*) FILTER (WHERE supplier_lead_time_days IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'stockout_frequency', count(*) FILTER (WHERE stockout_frequency IS NULL) AS v, count(*) FILTER (WHERE stockout_frequency IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'reorder_point', count(*) FILTER (WHERE reorder_point IS NULL) AS v, count(*) FILTER (WHERE reorder_point IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'expiry_date', count(*) FILTER (WHERE expiry_date IS NULL) AS v, count(*) FILTER (WHERE expiry_date IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'warehouse_capacity', count(*) FILTER (WHERE warehouse_capacity IS NULL) AS v, count(*) FILTER (WHERE warehouse_capacity IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'null', 'order_fulfillment_time_days', count(*) FILTER (WHERE order_fulfillment_time_days IS NULL) AS v, count(*) FILTER (WHERE order_fulfillment_time_days IS NULL) / count(*), NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT 'inventory_monitoring', 'duplicates', NULL, (SELECT count(*) FROM inventory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)), NULL, NULL, NULL
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'product_id', count(*) FILTER (WHERE product_id < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'store_id', count(*) FILTER (WHERE store_id < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'stock_levels', count(*) FILTER (WHERE stock_levels < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'supplier_lead_time_days', count(*) FILTER (WHERE supplier_lead_time_days < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'stockout_frequency', count(*) FILTER (WHERE stockout_frequency < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'reorder_point', count(*) FILTER (WHERE reorder_point < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'warehouse_capacity', count(*) FILTER (WHERE warehouse_capacity < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'inventory_monitoring', 'negative', 'order_fulfillment_time_days', count(*) FILTER (WHERE order_fulfillment_time_days < 0) AS v, NULL, NULL, NULL FROM inventory) WHERE v > 0
UNION ALL
SELECT 'inventory_monitoring', 'date_range', 'expiry_date', NULL, NULL, min(expiry_date), max(expiry_date) FROM inventory
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'rows' AS "check", CAST(NULL AS VARCHAR) AS column_name, count(*) AS value, CAST(NULL AS DOUBLE) AS share, CAST(NULL AS DATE) AS low, CAST(NULL AS DATE) AS high FROM pricing
UNION ALL
SELECT 'pricing_optimization', 'columns', NULL, 10, NULL, NULL, NULL
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) AS v, count(*) FILTER (WHERE product_id IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'store_id', count(*) FILTER (WHERE store_id IS NULL) AS v, count(*) FILTER (WHERE store_id IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'price', count(*) FILTER (WHERE price IS NULL) AS v, count(*) FILTER (WHERE price IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'competitor_prices', count(*) FILTER (WHERE competitor_prices IS NULL) AS v, count(*) FILTER (WHERE competitor_prices IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'discounts', count(*) FILTER (WHERE discounts IS NULL) AS v, count(*) FILTER (WHERE discounts IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'sales_volume', count(*) FILTER (WHERE sales_volume IS NULL) AS v, count(*) FILTER (WHERE sales_volume IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'customer_reviews', count(*) FILTER (WHERE customer_reviews IS NULL) AS v, count(*) FILTER (WHERE customer_reviews IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'return_rate_pct', count(*) FILTER (WHERE return_rate_pct IS NULL) AS v, count(*) FILTER (WHERE return_rate_pct IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'storage_cost', count(*) FILTER (WHERE storage_cost IS NULL) AS v, count(*) FILTER (WHERE storage_cost IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'null', 'elasticity_index', count(*) FILTER (WHERE elasticity_index IS NULL) AS v, count(*) FILTER (WHERE elasticity_index IS NULL) / count(*), NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT 'pricing_optimization', 'duplicates', NULL, (SELECT count(*) FROM pricing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pricing)), NULL, NULL, NULL
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'product_id', count(*) FILTER (WHERE product_id < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'store_id', count(*) FILTER (WHERE store_id < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'price', count(*) FILTER (WHERE price < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'competitor_prices', count(*) FILTER (WHERE competitor_prices < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'discounts', count(*) FILTER (WHERE discounts < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'sales_volume', count(*) FILTER (WHERE sales_volume < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'customer_reviews', count(*) FILTER (WHERE customer_reviews < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'return_rate_pct', count(*) FILTER (WHERE return_rate_pct < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'storage_cost', count(*) FILTER (WHERE storage_cost < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT * FROM (SELECT 'pricing_optimization', 'negative', 'elasticity_index', count(*) FILTER (WHERE elasticity_index < 0) AS v, NULL, NULL, NULL FROM pricing) WHERE v > 0
UNION ALL
SELECT 'demand_forecasting', 'missing_in_pricing', 'product_id',
  (SELECT count(DISTINCT product_id) FROM demand WHERE product_id IS NOT NULL
     AND product_id NOT IN (SELECT product_id FROM pricing WHERE product_id IS NOT NULL)),
  (SELECT count(DISTINCT product_id) FROM demand WHERE product_id IS NOT NULL
     AND product_id NOT IN (SELECT product_id FROM pricing WHERE product_id IS NOT NULL))
  / (SELECT count(DISTINCT product_id) FROM demand WHERE product_id IS NOT NULL),
  NULL, NULL
