-- Each train user's qualified items with strengths, and all seen items.
-- uses: interaction_strength, test_users
WITH seen AS (
    SELECT adventurer_id, list(DISTINCT content_id ORDER BY content_id) AS seen_items
    FROM train_views
    WHERE adventurer_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL
), liked AS (
    SELECT adventurer_id,
           list({'content_id': content_id, 'strength': strength} ORDER BY content_id) AS entries
    FROM interaction_strength
    GROUP BY ALL
)
SELECT adventurer_id,
       coalesce(entries, []) AS history,
       seen_items,
       coalesce(len(entries), 0)::INT AS history_count,
       len(seen_items)::INT AS seen_count,
       adventurer_id IN (FROM test_users) AS is_warm
FROM seen LEFT JOIN liked USING (adventurer_id)
