-- Each added item's 100 nearest catalogue items.
-- uses: new_item_features, unit_item_features
WITH added AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY content_id)) AS unit
    FROM new_item_features
), pairs AS (
    SELECT a.content_id, b.content_id AS neighbor_content_id, sum(a.unit * b.unit) AS similarity
    FROM added a JOIN unit_item_features b USING (block, feature)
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
