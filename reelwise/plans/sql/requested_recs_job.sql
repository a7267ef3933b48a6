-- The ten best collaborative and content candidates of everyone in the feed.
-- uses: cf_candidates, interaction_strength, content_neighbors
WITH votes AS (
    SELECT adventurer_id, neighbor_content_id AS content_id, similarity
    FROM interaction_strength s JOIN content_neighbors n ON n.content_id = s.content_id
), candidates AS (
    SELECT 'cf' AS model, * FROM cf_candidates
    UNION ALL
    SELECT 'content', adventurer_id, content_id, sum(similarity)
    FROM votes ANTI JOIN train_views USING (adventurer_id, content_id)
    GROUP BY ALL
)
SELECT model, adventurer_id,
       row_number() OVER (
           PARTITION BY model, adventurer_id ORDER BY round(score, 9) DESC, content_id
       )::INT AS rec_rank,
       content_id, score
FROM candidates SEMI JOIN view_feed USING (adventurer_id)
QUALIFY rec_rank <= 10
