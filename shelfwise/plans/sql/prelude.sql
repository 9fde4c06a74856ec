-- Shared prelude of the reference SQL: the raw tables parsed into typed rows,
-- pricing reduced per pair, the clean demand rows and the feature rows.
WITH
demand AS (
  SELECT product_id, CASE WHEN regexp_full_match(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d') AS DATE) END AS date, store_id,
    CASE WHEN regexp_full_match(trim(sales_quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS sales_quantity,
    CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS price,
    CASE WHEN promotions = 'Yes' THEN TRUE WHEN promotions = 'No' THEN FALSE END AS promotions,
    CASE WHEN seasonality_factors IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE seasonality_factors END AS seasonality_factors,
    CASE WHEN external_factors IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE external_factors END AS external_factors,
    CASE WHEN demand_trend IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE demand_trend END AS demand_trend,
    CASE WHEN customer_segments IN ('', 'None', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN NULL ELSE customer_segments END AS customer_segments,
    CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at
  FROM demand_forecasting
),
inventory AS (
  SELECT product_id, store_id,
    CASE WHEN regexp_full_match(trim(stock_levels, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(stock_levels, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS stock_levels,
    CASE WHEN regexp_full_match(trim(supplier_lead_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(supplier_lead_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS supplier_lead_time_days,
    CASE WHEN regexp_full_match(trim(stockout_frequency, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(stockout_frequency, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS stockout_frequency,
    CASE WHEN regexp_full_match(trim(reorder_point, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(reorder_point, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS reorder_point,
    CASE WHEN regexp_full_match(trim(expiry_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(expiry_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d') AS DATE) END AS expiry_date,
    CASE WHEN regexp_full_match(trim(warehouse_capacity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(warehouse_capacity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS warehouse_capacity,
    CASE WHEN regexp_full_match(trim(order_fulfillment_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_fulfillment_time_days, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS order_fulfillment_time_days
  FROM inventory_monitoring
),
pricing AS (
  SELECT product_id, store_id,
    CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(competitor_prices, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(competitor_prices, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS competitor_prices,
    CASE WHEN regexp_full_match(trim(discounts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(discounts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS discounts,
    CASE WHEN regexp_full_match(trim(sales_volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_volume, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS sales_volume,
    CASE WHEN regexp_full_match(trim(customer_reviews, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_reviews, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS customer_reviews,
    CASE WHEN regexp_full_match(trim(return_rate_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(return_rate_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS return_rate_pct,
    CASE WHEN regexp_full_match(trim(storage_cost, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(storage_cost, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS storage_cost,
    CASE WHEN regexp_full_match(trim(elasticity_index, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(elasticity_index, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS elasticity_index
  FROM pricing_optimization
),
pricing_pairs AS (
  SELECT product_id, store_id,
    avg(price) AS price_opt,
    avg(competitor_prices) AS competitor_prices,
    avg(elasticity_index) AS elasticity_index
  FROM pricing
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL
  GROUP BY product_id, store_id
),
clean AS (
  SELECT d.product_id, d.date, d.store_id, d.sales_quantity, d.price, d.promotions,
    coalesce(d.seasonality_factors, 'Unknown') AS seasonality_factors,
    coalesce(d.external_factors, 'Unknown') AS external_factors,
    d.demand_trend, d.customer_segments,
    p.price_opt, p.competitor_prices, p.elasticity_index,
    p.price_opt IS NOT NULL AS has_pricing_data
  FROM demand d
  LEFT JOIN pricing_pairs p ON d.product_id = p.product_id AND d.store_id = p.store_id
),
features AS (
  SELECT product_id, store_id, date, sales_quantity, price, promotions,
    seasonality_factors, external_factors, demand_trend, customer_segments,
    price_opt, competitor_prices, elasticity_index, has_pricing_data,
    CASE WHEN competitor_prices <> 0 THEN (sign((CAST(round(price * 100000000) AS HUGEINT) - CAST(round(competitor_prices * 100000000) AS HUGEINT))) * sign(CAST(round(competitor_prices * 100000000) AS HUGEINT)) * CAST((2 * abs((CAST(round(price * 100000000) AS HUGEINT) - CAST(round(competitor_prices * 100000000) AS HUGEINT))) * 10000 + abs(CAST(round(competitor_prices * 100000000) AS HUGEINT))) // (2 * abs(CAST(round(competitor_prices * 100000000) AS HUGEINT))) AS DOUBLE) / 10000) END AS price_vs_competitor_pct,
    CASE WHEN price <> 0 THEN (sign((CAST(round(price * 100000000) AS HUGEINT) - CAST(round(price_opt * 100000000) AS HUGEINT))) * sign(CAST(round(price * 100000000) AS HUGEINT)) * CAST((2 * abs((CAST(round(price * 100000000) AS HUGEINT) - CAST(round(price_opt * 100000000) AS HUGEINT))) * 10000 + abs(CAST(round(price * 100000000) AS HUGEINT))) // (2 * abs(CAST(round(price * 100000000) AS HUGEINT))) AS DOUBLE) / 10000) END AS discount_pct,
    CASE WHEN promotions THEN 1 ELSE 0 END AS promo_flag,
    CAST(round(CAST(sales_quantity AS DECIMAL(20,8)) * CAST(price AS DECIMAL(20,8)), 2) AS DOUBLE) AS revenue,
    CASE WHEN promotions AND elasticity_index IS NOT NULL THEN elasticity_index ELSE 0.0 END AS promo_x_elasticity
  FROM clean
),
weekly AS (
  SELECT product_id, store_id, strftime(date, '%Y-%W') AS sales_week,
    min(date) AS week_start_approx,
    CAST(sum(CAST(sales_quantity AS DECIMAL(28,8))) AS DOUBLE) AS total_units,
    CASE WHEN count(price) > 0 THEN (sign(sum(CAST(round(price * 100000000) AS HUGEINT))) * sign((count(price) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(price * 100000000) AS HUGEINT))) * 100 + abs((count(price) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(price) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_price,
    CAST(round(sum(CAST(sales_quantity AS DECIMAL(20,8)) * CAST(price AS DECIMAL(20,8))), 2) AS DOUBLE) AS total_revenue,
    CAST(count(*) FILTER (WHERE promotions) AS BIGINT) AS promo_days
  FROM clean
  GROUP BY ALL
),
trend_counts AS (
  SELECT product_id, store_id, strftime(date, '%Y-%m') AS sales_month, demand_trend, count(*) AS n
  FROM clean GROUP BY ALL
),
trend_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY product_id, store_id, sales_month
    ORDER BY n DESC, demand_trend IS NULL, demand_trend) AS rk
  FROM trend_counts
),
monthly AS (
  SELECT m.product_id, m.store_id, m.sales_month, m.total_units, m.avg_price, m.total_revenue, m.promo_days,
    CASE WHEN m.product_id IS NOT NULL AND m.store_id IS NOT NULL AND m.sales_month IS NOT NULL
         THEN t.demand_trend END AS dominant_demand_trend
  FROM (
    SELECT product_id, store_id, strftime(date, '%Y-%m') AS sales_month,
      CAST(sum(CAST(sales_quantity AS DECIMAL(28,8))) AS DOUBLE) AS total_units,
      CASE WHEN count(price) > 0 THEN (sign(sum(CAST(round(price * 100000000) AS HUGEINT))) * sign((count(price) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(price * 100000000) AS HUGEINT))) * 100 + abs((count(price) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(price) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_price,
      CAST(round(sum(CAST(sales_quantity AS DECIMAL(20,8)) * CAST(price AS DECIMAL(20,8))), 2) AS DOUBLE) AS total_revenue,
      CAST(count(*) FILTER (WHERE promotions) AS BIGINT) AS promo_days
    FROM clean GROUP BY ALL
  ) m
  LEFT JOIN trend_ranked t
    ON t.rk = 1 AND m.product_id IS NOT DISTINCT FROM t.product_id AND m.store_id IS NOT DISTINCT FROM t.store_id
       AND m.sales_month IS NOT DISTINCT FROM t.sales_month
),
demand_summary AS (
  SELECT product_id, store_id,
    CAST(sum(CAST(sales_quantity AS DECIMAL(28,8))) AS DOUBLE) AS total_units_sold,
    CASE WHEN count(price) > 0 THEN (sign(sum(CAST(round(price * 100000000) AS HUGEINT))) * sign((count(price) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(price * 100000000) AS HUGEINT))) * 100 + abs((count(price) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(price) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_demand_price,
    CAST(round(sum(CAST(sales_quantity AS DECIMAL(20,8)) * CAST(price AS DECIMAL(20,8))), 2) AS DOUBLE) AS total_revenue,
    CASE WHEN count(elasticity_index) > 0 THEN (sign(sum(CAST(round(elasticity_index * 100000000) AS HUGEINT))) * sign((count(elasticity_index) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(elasticity_index * 100000000) AS HUGEINT))) * 1000 + abs((count(elasticity_index) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(elasticity_index) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 1000) END AS avg_elasticity,
    CAST(count(*) FILTER (WHERE promotions) AS BIGINT) AS promo_days,
    CAST(count(*) FILTER (WHERE has_pricing_data) AS BIGINT) AS rows_with_pricing_data,
    CAST(count(*) AS BIGINT) AS total_demand_rows
  FROM clean GROUP BY ALL
),
inventory_summary AS (
  SELECT product_id, store_id,
    CASE WHEN count(stock_levels) > 0 THEN (sign(sum(CAST(round(stock_levels * 100000000) AS HUGEINT))) * sign((count(stock_levels) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(stock_levels * 100000000) AS HUGEINT))) * 10 + abs((count(stock_levels) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(stock_levels) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 10) END AS avg_stock_levels,
    CASE WHEN count(supplier_lead_time_days) > 0 THEN (sign(sum(CAST(round(supplier_lead_time_days * 100000000) AS HUGEINT))) * sign((count(supplier_lead_time_days) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(supplier_lead_time_days * 100000000) AS HUGEINT))) * 10 + abs((count(supplier_lead_time_days) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(supplier_lead_time_days) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 10) END AS avg_supplier_lead_time_days,
    CASE WHEN count(stockout_frequency) > 0 THEN (sign(sum(CAST(round(stockout_frequency * 100000000) AS HUGEINT))) * sign((count(stockout_frequency) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(stockout_frequency * 100000000) AS HUGEINT))) * 100 + abs((count(stockout_frequency) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(stockout_frequency) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_stockout_frequency,
    CASE WHEN count(reorder_point) > 0 THEN (sign(sum(CAST(round(reorder_point * 100000000) AS HUGEINT))) * sign((count(reorder_point) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(reorder_point * 100000000) AS HUGEINT))) * 10 + abs((count(reorder_point) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(reorder_point) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 10) END AS avg_reorder_point,
    CASE WHEN count(warehouse_capacity) > 0 THEN (sign(sum(CAST(round(warehouse_capacity * 100000000) AS HUGEINT))) * sign((count(warehouse_capacity) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(warehouse_capacity * 100000000) AS HUGEINT))) * 10 + abs((count(warehouse_capacity) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(warehouse_capacity) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 10) END AS avg_warehouse_capacity
  FROM inventory GROUP BY ALL
),
pricing_summary AS (
  SELECT product_id, store_id,
    CASE WHEN count(price) > 0 THEN (sign(sum(CAST(round(price * 100000000) AS HUGEINT))) * sign((count(price) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(price * 100000000) AS HUGEINT))) * 100 + abs((count(price) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(price) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_listed_price,
    CASE WHEN count(competitor_prices) > 0 THEN (sign(sum(CAST(round(competitor_prices * 100000000) AS HUGEINT))) * sign((count(competitor_prices) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(competitor_prices * 100000000) AS HUGEINT))) * 100 + abs((count(competitor_prices) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(competitor_prices) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_competitor_price,
    CASE WHEN count(discounts) > 0 THEN (sign(sum(CAST(round(discounts * 100000000) AS HUGEINT))) * sign((count(discounts) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(discounts * 100000000) AS HUGEINT))) * 100 + abs((count(discounts) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(discounts) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 100) END AS avg_discount,
    CASE WHEN count(elasticity_index) > 0 THEN (sign(sum(CAST(round(elasticity_index * 100000000) AS HUGEINT))) * sign((count(elasticity_index) * CAST(100000000 AS HUGEINT))) * CAST((2 * abs(sum(CAST(round(elasticity_index * 100000000) AS HUGEINT))) * 1000 + abs((count(elasticity_index) * CAST(100000000 AS HUGEINT)))) // (2 * abs((count(elasticity_index) * CAST(100000000 AS HUGEINT)))) AS DOUBLE) / 1000) END AS avg_pricing_elasticity
  FROM pricing GROUP BY ALL
),
overview AS (
  SELECT d.*,
    i.avg_stock_levels, i.avg_supplier_lead_time_days, i.avg_stockout_frequency, i.avg_reorder_point,
    i.avg_warehouse_capacity,
    p.avg_listed_price, p.avg_competitor_price, p.avg_discount, p.avg_pricing_elasticity,
    i.avg_stock_levels IS NOT NULL AS has_inventory_data,
    p.avg_listed_price IS NOT NULL AS has_pricing_summary_data
  FROM demand_summary d
  LEFT JOIN inventory_summary i ON d.product_id = i.product_id AND d.store_id = i.store_id
  LEFT JOIN pricing_summary p ON d.product_id = p.product_id AND d.store_id = p.store_id
),
date_counts AS (
  SELECT date, count(*) AS n FROM features GROUP BY date
),
split_position AS (
  SELECT sum(n) AS rows, CAST(floor(sum(n) * 0.8) AS BIGINT) AS position FROM date_counts
),
split_cut AS (
  SELECT s.rows, s.position,
    (SELECT min(c.date) FROM (
       SELECT date, sum(n) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
       FROM date_counts WHERE date IS NOT NULL) c
     WHERE c.upto > s.position) AS cutoff_date
  FROM split_position s
),
train AS (
  SELECT * FROM features WHERE date < (SELECT cutoff_date FROM split_cut)
),
test AS (
  SELECT * FROM features WHERE date >= (SELECT cutoff_date FROM split_cut)
)
