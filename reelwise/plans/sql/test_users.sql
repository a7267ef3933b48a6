-- The signed-in users of the test split.
SELECT DISTINCT adventurer_id FROM test_views WHERE adventurer_id IS NOT NULL
