-- The audience neighbours over both splits, with each pair's rank from the train split alone.
-- uses: combined_strength, cf_neighbors
WITH entries AS (
    SELECT *, sqrt(sum(strength * strength) OVER (PARTITION BY content_id)) AS norm
    FROM combined_strength
), pairs AS (
    SELECT a.content_id, b.content_id AS neighbor_content_id,
           sum(a.strength * b.strength) / max(a.norm * b.norm) AS similarity
    FROM entries a JOIN entries b USING (adventurer_id)
    WHERE a.content_id <> b.content_id
    GROUP BY ALL
), merged AS (
    SELECT content_id, neighbor_content_id,
           row_number() OVER (
               PARTITION BY content_id ORDER BY round(similarity, 9) DESC, neighbor_content_id
           )::INT AS neighbor_rank,
           similarity
    FROM pairs
    QUALIFY neighbor_rank <= 50
)
SELECT merged.*, saved.neighbor_rank AS previous_rank
FROM merged LEFT JOIN cf_neighbors saved USING (content_id, neighbor_content_id)
