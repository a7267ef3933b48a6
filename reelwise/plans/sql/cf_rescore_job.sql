-- Collaborative lists from the histories of both splits and the neighbours of the train split.
-- uses: combined_strength, cf_neighbors
WITH candidates AS (
    SELECT adventurer_id, neighbor_content_id AS content_id, sum(similarity * strength) AS score
    FROM combined_strength JOIN cf_neighbors USING (content_id)
    GROUP BY 1, 2
)
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
           AS rec_rank,
       content_id, score
FROM candidates ANTI JOIN combined_strength USING (adventurer_id, content_id)
QUALIFY rec_rank <= 10
