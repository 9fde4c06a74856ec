SELECT 'demand_forecasting' AS table_name, count(*) AS rows FROM demand_forecasting
UNION ALL SELECT 'inventory_monitoring', count(*) FROM inventory_monitoring
UNION ALL SELECT 'pricing_optimization', count(*) FROM pricing_optimization
