SELECT promotions AS raw_text,
  CASE WHEN promotions = 'Yes' THEN TRUE WHEN promotions = 'No' THEN FALSE END AS flag,
  count(*) AS rows
FROM demand_forecasting GROUP BY promotions
