-- Each item's 100 nearest items in the changed catalogue, and each pair's rank before the changes.
-- uses: current_item_features, content_neighbors
WITH units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY content_id)) AS unit
    FROM current_item_features
), pairs AS (
    SELECT a.content_id, b.content_id AS neighbor_content_id, sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b USING (block, feature)
    WHERE a.content_id <> b.content_id
    GROUP BY ALL
), nearest AS (
    SELECT content_id, neighbor_content_id,
           row_number() OVER (
               PARTITION BY content_id ORDER BY round(similarity, 9) DESC, neighbor_content_id
           )::INT AS neighbor_rank,
           similarity
    FROM pairs
    WHERE similarity > 0
    QUALIFY neighbor_rank <= 100
)
SELECT nearest.*, saved.neighbor_rank AS previous_rank
FROM nearest LEFT JOIN content_neighbors saved USING (content_id, neighbor_content_id)
