, days AS (
  SELECT product_id, store_id, date, sum(sales_quantity) AS units
  FROM demand
  WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
)
SELECT d.product_id, d.store_id, d.date, d.units,
  count(e.date) AS earlier_dates,
  date_diff('day', max(e.date), d.date) AS days_since_last,
  list(e.units ORDER BY e.date DESC)[1] AS last_units,
  coalesce(sum(e.units) FILTER (WHERE e.date >= d.date - 7), 0) AS units_7d,
  coalesce(sum(e.units) FILTER (WHERE e.date >= d.date - 28), 0) AS units_28d,
  avg(e.units) AS mean_units
FROM days d
LEFT JOIN days e ON e.product_id = d.product_id AND e.store_id = d.store_id AND e.date < d.date
GROUP BY d.product_id, d.store_id, d.date, d.units
