-- How each user's items and their audience neighbours overlap.
-- uses: cf_votes, interaction_strength
WITH sizes AS (
    SELECT adventurer_id, count(*) AS history_items FROM interaction_strength GROUP BY ALL
), inside AS (
    SELECT adventurer_id, count(DISTINCT source_content_id) AS linked
    FROM cf_votes SEMI JOIN interaction_strength USING (adventurer_id, content_id)
    GROUP BY ALL
), outside AS (
    SELECT adventurer_id, count(*) AS reached, count(*) FILTER (votes > 1) AS shared
    FROM (
        SELECT adventurer_id, content_id, count(*) AS votes
        FROM cf_votes ANTI JOIN interaction_strength USING (adventurer_id, content_id)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT adventurer_id, history_items,
       coalesce(linked, 0) AS linked_items,
       linked_items / history_items AS coherence,
       coalesce(reached, 0) AS candidates,
       coalesce(shared, 0) AS shared_candidates
FROM sizes LEFT JOIN inside USING (adventurer_id) LEFT JOIN outside USING (adventurer_id)
