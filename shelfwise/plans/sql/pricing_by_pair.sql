SELECT * FROM pricing_pairs
