-- Each item's 50 nearest items by the cosine of their strengths over users.
-- uses: interaction_strength
WITH entries AS (
    SELECT *, sqrt(sum(strength * strength) OVER (PARTITION BY content_id)) AS norm
    FROM interaction_strength
), pairs AS (
    SELECT a.content_id, b.content_id AS neighbor_content_id,
           sum(a.strength * b.strength) / max(a.norm * b.norm) AS similarity
    FROM entries a JOIN entries b USING (adventurer_id)
    WHERE a.content_id <> b.content_id
    GROUP BY ALL
)
SELECT content_id, neighbor_content_id,
       row_number() OVER (
           PARTITION BY content_id ORDER BY round(similarity, 9) DESC, neighbor_content_id
       )::INT AS neighbor_rank,
       similarity
FROM pairs
QUALIFY neighbor_rank <= 50
