SELECT * FROM overview
