-- Items that a user finished in the test split and never viewed in the train split.
-- uses: qualified_test_views
SELECT adventurer_id, content_id FROM qualified_test_views
WHERE adventurer_id IS NOT NULL AND content_id IS NOT NULL
EXCEPT
SELECT adventurer_id, content_id FROM train_views
