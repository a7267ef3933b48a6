-- The number of qualified views of each user and item in both splits.
-- uses: all_qualified_views
SELECT adventurer_id, content_id, count(*) AS strength
FROM all_qualified_views
WHERE adventurer_id IS NOT NULL AND content_id IS NOT NULL
GROUP BY ALL
