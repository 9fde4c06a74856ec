SELECT 'not_null.agg_weekly_sales.product_id' AS test_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM weekly
UNION ALL SELECT 'not_null.agg_weekly_sales.store_id', count(*) FILTER (WHERE store_id IS NULL) FROM weekly
UNION ALL SELECT 'not_null.agg_weekly_sales.total_units', count(*) FILTER (WHERE total_units IS NULL) FROM weekly
UNION ALL SELECT 'not_null.agg_monthly_sales.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM monthly
UNION ALL SELECT 'not_null.agg_monthly_sales.store_id', count(*) FILTER (WHERE store_id IS NULL) FROM monthly
UNION ALL SELECT 'not_null.agg_monthly_sales.total_units', count(*) FILTER (WHERE total_units IS NULL) FROM monthly
UNION ALL SELECT 'not_null.mart_product_store_overview.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM overview
UNION ALL SELECT 'not_null.mart_product_store_overview.store_id', count(*) FILTER (WHERE store_id IS NULL) FROM overview
UNION ALL SELECT 'not_null.mart_product_store_overview.total_units_sold', count(*) FILTER (WHERE total_units_sold IS NULL) FROM overview
UNION ALL SELECT 'not_null.fct_demand_features.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM features
UNION ALL SELECT 'not_null.fct_demand_features.store_id', count(*) FILTER (WHERE store_id IS NULL) FROM features
UNION ALL SELECT 'not_null.fct_demand_features.date', count(*) FILTER (WHERE date IS NULL) FROM features
UNION ALL SELECT 'not_null.fct_demand_features.sales_quantity', count(*) FILTER (WHERE sales_quantity IS NULL) FROM features
UNION ALL SELECT 'not_null.fct_demand_features.revenue', count(*) FILTER (WHERE revenue IS NULL) FROM features
UNION ALL SELECT 'not_null.fct_demand_features.promo_flag', count(*) FILTER (WHERE promo_flag IS NULL) FROM features
UNION ALL SELECT 'accepted_values.fct_demand_features.promo_flag', count(*) FILTER (WHERE promo_flag IS NOT NULL AND promo_flag NOT IN (0, 1)) FROM features
UNION ALL SELECT 'unique.mart_product_store_overview.product_id_store_id', count(*) FROM (
  SELECT product_id, store_id FROM overview GROUP BY ALL HAVING count(*) > 1)
