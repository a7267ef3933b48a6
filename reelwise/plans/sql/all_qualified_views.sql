-- Qualified views of both splits.
-- uses: qualified_views, qualified_test_views
SELECT * FROM qualified_views UNION ALL SELECT * FROM qualified_test_views
