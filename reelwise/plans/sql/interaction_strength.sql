-- The number of qualified train views of each user and item.
-- uses: qualified_views
SELECT adventurer_id, content_id, count(*) AS strength
FROM qualified_views
WHERE adventurer_id IS NOT NULL AND content_id IS NOT NULL
GROUP BY ALL
