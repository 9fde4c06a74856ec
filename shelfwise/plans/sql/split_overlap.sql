SELECT count(*) AS shared_dates FROM (SELECT date FROM train INTERSECT SELECT date FROM test)
