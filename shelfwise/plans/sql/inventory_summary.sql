SELECT * FROM inventory_summary
