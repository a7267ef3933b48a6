-- One row for each qualified train item of a test user and each of its content neighbours.
-- uses: interaction_strength, test_users, content_neighbors
SELECT adventurer_id, neighbor_content_id AS content_id, n.content_id AS source_id, similarity
FROM interaction_strength s
SEMI JOIN test_users USING (adventurer_id)
JOIN content_neighbors n ON n.content_id = s.content_id
