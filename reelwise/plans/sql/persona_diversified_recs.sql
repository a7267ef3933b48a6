-- Collaborative lists with at most two items of a genre for the persona that explores most.
-- uses: cf_candidates, content_metadata_clean, persona_features, persona_labels
WITH widest AS (
    SELECT cluster FROM persona_features JOIN persona_labels USING (adventurer_id)
    GROUP BY cluster
    ORDER BY avg(unique_publishers_viewed) DESC, cluster
    LIMIT 1
), kept AS (
    SELECT adventurer_id, content_id, score, coalesce(genre_id, 'unknown') AS genre,
           cluster = (FROM widest) AS is_explorer,
           row_number() OVER (
               PARTITION BY adventurer_id, genre ORDER BY round(score, 9) DESC, content_id
           ) AS genre_rank
    FROM cf_candidates
    JOIN persona_labels USING (adventurer_id)
    LEFT JOIN content_metadata_clean USING (content_id)
)
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
           AS rec_rank,
       content_id, score, genre AS genre_id, is_explorer
FROM kept
WHERE genre_rank <= 2 OR NOT is_explorer
QUALIFY rec_rank <= 10
