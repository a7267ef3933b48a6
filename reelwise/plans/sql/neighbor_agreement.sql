-- How many of each item's audience neighbours are also its content neighbours.
-- uses: cf_neighbors, content_neighbors
SELECT content_id, count(*) AS audience_neighbors, count(b.similarity) AS shared_neighbors,
       coalesce(sum(a.similarity) FILTER (b.similarity IS NOT NULL), 0) / sum(a.similarity)
           AS explained_share
FROM cf_neighbors a LEFT JOIN content_neighbors b USING (content_id, neighbor_content_id)
GROUP BY ALL
