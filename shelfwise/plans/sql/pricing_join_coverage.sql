SELECT
  (SELECT count(*) FROM clean) AS rows,
  (SELECT count(*) FROM clean WHERE NOT has_pricing_data) AS rows_without_pricing,
  (SELECT count(DISTINCT product_id) FROM demand
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM pricing_pairs)) AS products_without_pricing
