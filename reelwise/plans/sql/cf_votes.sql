-- One row for each history item of a user and each of that item's audience neighbours.
-- uses: interaction_strength, cf_neighbors
SELECT adventurer_id, neighbor_content_id AS content_id, n.content_id AS source_content_id,
       strength, similarity, similarity * strength AS contribution
FROM interaction_strength s JOIN cf_neighbors n ON n.content_id = s.content_id
