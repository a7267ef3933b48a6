-- The number and last day of each user's qualified views of each item.
-- uses: qualified_views
SELECT adventurer_id, content_id, count(*) AS strength, max(event_day_index) AS last_day
FROM qualified_views
WHERE adventurer_id IS NOT NULL AND content_id IS NOT NULL
GROUP BY ALL
