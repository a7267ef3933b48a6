-- Items connected by chains of mutual top-three neighbourhood.
-- uses: cf_neighbors, interaction_strength
WITH RECURSIVE mutual AS (
    SELECT content_id AS a, neighbor_content_id AS b FROM cf_neighbors WHERE neighbor_rank <= 3
    INTERSECT
    SELECT neighbor_content_id, content_id FROM cf_neighbors WHERE neighbor_rank <= 3
), reachable(content_id, member) AS (
    SELECT content_id, content_id FROM interaction_strength
    UNION
    SELECT content_id, b FROM reachable JOIN mutual ON a = member
)
SELECT content_id, min(member) AS group_id, count(*) AS group_size, count(b)::INT AS links
FROM reachable LEFT JOIN mutual ON a = content_id AND b = member
GROUP BY ALL
