SELECT * FROM demand_summary
