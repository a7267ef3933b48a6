-- Catalogue items that are nobody's audience neighbour.
-- uses: cf_neighbors, interaction_strength, qualified_test_views
WITH counted AS (
    SELECT content_id,
           (SELECT count(adventurer_id) FROM train_views v WHERE v.content_id = items.content_id)
               AS train_view_count,
           (SELECT count(adventurer_id) FROM qualified_test_views v
            WHERE v.content_id = items.content_id) AS qualified_test_count
    FROM (
        SELECT content_id FROM content_metadata EXCEPT SELECT neighbor_content_id FROM cf_neighbors
    ) items
)
SELECT content_id,
       CASE WHEN train_view_count = 0 THEN 'never_viewed'
            WHEN content_id NOT IN (SELECT content_id FROM interaction_strength)
                THEN 'never_qualified'
            WHEN content_id NOT IN (SELECT content_id FROM cf_neighbors) THEN 'no_shared_viewers'
            ELSE 'outranked' END AS reason,
       train_view_count, qualified_test_count
FROM counted
