-- Each test user's ten best matches among the newly added items.
-- uses: interaction_strength, test_users, new_item_neighbors
WITH candidates AS (
    SELECT adventurer_id, placed.content_id, sum(similarity) AS score
    FROM interaction_strength liked
    SEMI JOIN test_users USING (adventurer_id)
    JOIN new_item_neighbors placed ON neighbor_content_id = liked.content_id
    GROUP BY ALL
)
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
           AS rec_rank,
       content_id, score
FROM candidates ANTI JOIN train_views USING (adventurer_id, content_id)
QUALIFY rec_rank <= 10
