SELECT 'demand_forecasting' AS table_name, 'sales_quantity' AS column_name, sales_quantity AS raw_text,
  CASE WHEN regexp_full_match(trim(sales_quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM demand_forecasting GROUP BY sales_quantity
UNION ALL
SELECT 'demand_forecasting' AS table_name, 'price' AS column_name, price AS raw_text,
  CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM demand_forecasting GROUP BY price
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'stock_levels' AS column_name, stock_levels AS raw_text,
  CASE WHEN regexp_full_match(trim(stock_levels, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(stock_levels, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM inventory_monitoring GROUP BY stock_levels
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'supplier_lead_time_days' AS column_name, supplier_lead_time_days AS raw_text,
  CASE WHEN regexp_full_match(trim(supplier_lead_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(supplier_lead_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM inventory_monitoring GROUP BY supplier_lead_time_days
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'stockout_frequency' AS column_name, stockout_frequency AS raw_text,
  CASE WHEN regexp_full_match(trim(stockout_frequency, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(stockout_frequency, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM inventory_monitoring GROUP BY stockout_frequency
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'reorder_point' AS column_name, reorder_point AS raw_text,
  CASE WHEN regexp_full_match(trim(reorder_point, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(reorder_point, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM inventory_monitoring GROUP BY reorder_point
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'warehouse_capacity' AS column_name, warehouse_capacity AS raw_text,
  CASE WHEN regexp_full_match(trim(warehouse_capacity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(warehouse_capacity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM inventory_monitoring GROUP BY warehouse_capacity
UNION ALL
SELECT 'inventory_monitoring' AS table_name, 'order_fulfillment_time_days' AS column_name, order_fulfillment_time_days AS raw_text,
  CASE WHEN regexp_full_match(trim(order_fulfillment_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_fulfillment_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM inventory_monitoring GROUP BY order_fulfillment_time_days
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'price' AS column_name, price AS raw_text,
  CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY price
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'competitor_prices' AS column_name, competitor_prices AS raw_text,
  CASE WHEN regexp_full_match(trim(competitor_prices, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(competitor_prices, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY competitor_prices
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'discounts' AS column_name, discounts AS raw_text,
  CASE WHEN regexp_full_match(trim(discounts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(discounts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY discounts
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'sales_volume' AS column_name, sales_volume AS raw_text,
  CASE WHEN regexp_full_match(trim(sales_volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY sales_volume
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'customer_reviews' AS column_name, customer_reviews AS raw_text,
  CASE WHEN regexp_full_match(trim(customer_reviews, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_reviews, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY customer_reviews
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'return_rate_pct' AS column_name, return_rate_pct AS raw_text,
  CASE WHEN regexp_full_match(trim(return_rate_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(return_rate_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY return_rate_pct
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'storage_cost' AS column_name, storage_cost AS raw_text,
  CASE WHEN regexp_full_match(trim(storage_cost, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(storage_cost, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY storage_cost
UNION ALL
SELECT 'pricing_optimization' AS table_name, 'elasticity_index' AS column_name, elasticity_index AS raw_text,
  CASE WHEN regexp_full_match(trim(elasticity_index, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(elasticity_index, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS parsed,
  count(*) AS rows
FROM pricing_optimization GROUP BY elasticity_index
