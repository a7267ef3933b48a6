-- The whole view log: both splits together.
SELECT * FROM train_views UNION ALL SELECT * FROM test_views
