SELECT count(*) AS pairs,
  count(*) FILTER (WHERE NOT (
    ((o.total_units_sold IS NULL AND w.u IS NULL) OR abs(o.total_units_sold - w.u) <= 1e-9 * greatest(abs(o.total_units_sold), abs(w.u)))
    AND ((o.total_units_sold IS NULL AND m.u IS NULL) OR abs(o.total_units_sold - m.u) <= 1e-9 * greatest(abs(o.total_units_sold), abs(m.u)))
  ) OR (o.total_units_sold IS NULL) <> (w.u IS NULL) OR (o.total_units_sold IS NULL) <> (m.u IS NULL)) AS mismatched
FROM overview o
LEFT JOIN (SELECT product_id, store_id, sum(total_units) AS u FROM weekly GROUP BY ALL) w
  ON o.product_id IS NOT DISTINCT FROM w.product_id AND o.store_id IS NOT DISTINCT FROM w.store_id
LEFT JOIN (SELECT product_id, store_id, sum(total_units) AS u FROM monthly GROUP BY ALL) m
  ON o.product_id IS NOT DISTINCT FROM m.product_id AND o.store_id IS NOT DISTINCT FROM m.store_id
