SELECT column_name, nulls, CAST(rank AS INTEGER) AS rank FROM (
  SELECT column_name, nulls, row_number() OVER (ORDER BY nulls DESC, column_name) AS rank
  FROM (UNPIVOT (SELECT
      count(*) FILTER (WHERE product_id IS NULL) AS product_id,
      count(*) FILTER (WHERE store_id IS NULL) AS store_id,
      count(*) FILTER (WHERE date IS NULL) AS date,
      count(*) FILTER (WHERE sales_quantity IS NULL) AS sales_quantity,
      count(*) FILTER (WHERE price IS NULL) AS price,
      count(*) FILTER (WHERE promotions IS NULL) AS promotions,
      count(*) FILTER (WHERE seasonality_factors IS NULL) AS seasonality_factors,
      count(*) FILTER (WHERE external_factors IS NULL) AS external_factors,
      count(*) FILTER (WHERE demand_trend IS NULL) AS demand_trend,
      count(*) FILTER (WHERE customer_segments IS NULL) AS customer_segments,
      count(*) FILTER (WHERE price_opt IS NULL) AS price_opt,
      count(*) FILTER (WHERE competitor_prices IS NULL) AS competitor_prices,
      count(*) FILTER (WHERE elasticity_index IS NULL) AS elasticity_index,
      count(*) FILTER (WHERE has_pricing_data IS NULL) AS has_pricing_data,
      count(*) FILTER (WHERE price_vs_competitor_pct IS NULL) AS price_vs_competitor_pct,
      count(*) FILTER (WHERE discount_pct IS NULL) AS discount_pct,
      count(*) FILTER (WHERE promo_flag IS NULL) AS promo_flag,
      count(*) FILTER (WHERE revenue IS NULL) AS revenue,
      count(*) FILTER (WHERE promo_x_elasticity IS NULL) AS promo_x_elasticity
    FROM train) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
  WHERE nulls > 0
) WHERE rank <= 10
