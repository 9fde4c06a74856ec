SELECT s.rows, s.position, s.cutoff_date,
  (SELECT count(*) FROM train) AS train_rows,
  (SELECT count(*) FROM test) AS test_rows,
  (SELECT count(*) FROM features WHERE date IS NULL) AS null_date_rows
FROM split_cut s
