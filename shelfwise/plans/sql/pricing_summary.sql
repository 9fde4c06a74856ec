SELECT * FROM pricing_summary
