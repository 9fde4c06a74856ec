, sold AS (
  SELECT product_id, promotions, price, ln(price) AS x, ln(sales_quantity) AS y
  FROM demand
  WHERE product_id IS NOT NULL AND promotions IS NOT NULL AND price > 0 AND sales_quantity > 0
),
centred AS (
  SELECT product_id, x - avg(x) OVER g AS x, y - avg(y) OVER g AS y, min(price) OVER g < max(price) OVER g AS varied
  FROM sold
  WINDOW g AS (PARTITION BY product_id, promotions)
),
listed AS (
  SELECT product_id, sum(CAST(round(elasticity_index * 100000000) AS HUGEINT)) AS total, CAST(count(elasticity_index) AS HUGEINT) * 100000000 AS n
  FROM pricing
  GROUP BY product_id
)
SELECT c.product_id, count(*) AS observations,
  CASE WHEN bool_or(varied) THEN round(-sum(x * y) / sum(x * x), 4) END AS elasticity,
  any_value(CASE WHEN n > 0 THEN sign(total) * CAST((2 * abs(total) * 10000 + n) // (2 * n) AS DOUBLE) / 10000 END) AS listed_elasticity
FROM centred c
LEFT JOIN listed l ON l.product_id = c.product_id
GROUP BY c.product_id
