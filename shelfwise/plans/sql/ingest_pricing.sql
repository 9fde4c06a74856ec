SELECT * FROM pricing
