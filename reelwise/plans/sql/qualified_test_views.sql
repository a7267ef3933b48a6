-- Test views watched to at least 60%.
SELECT * FROM test_views WHERE watch_ratio >= 0.6 AND NOT isnan(watch_ratio)
