-- Each test user's ten unseen items that are most like their history.
-- uses: content_votes
WITH candidates AS (
    SELECT adventurer_id, content_id, sum(similarity) AS score
    FROM content_votes ANTI JOIN train_views USING (adventurer_id, content_id)
    GROUP BY ALL
)
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
           AS rec_rank,
       content_id, score
FROM candidates
QUALIFY rec_rank <= 10
