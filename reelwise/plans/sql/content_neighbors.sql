-- Each item's 100 nearest items by the cosine of their feature vectors.
-- uses: unit_item_features
WITH pairs AS (
    SELECT a.content_id, b.content_id AS neighbor_content_id, sum(a.unit * b.unit) AS similarity
    FROM unit_item_features a JOIN unit_item_features b USING (block, feature)
    WHERE a.content_id <> b.content_id
    GROUP BY ALL
)
SELECT content_id, neighbor_content_id,
       row_number() OVER (
           PARTITION BY content_id ORDER BY round(similarity, 9) DESC, neighbor_content_id
       )::INT AS neighbor_rank,
       similarity
FROM pairs
WHERE similarity > 0
QUALIFY neighbor_rank <= 100
