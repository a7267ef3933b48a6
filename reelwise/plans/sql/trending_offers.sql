-- For each test user, enough of the pool to leave ten items whatever they have viewed.
-- uses: all_views, test_users, trending_pool
SELECT adventurer_id, pool_rank, content_id, score
FROM (
    SELECT adventurer_id, unnest(generate_series(1, count(DISTINCT content_id) + 10)) AS pool_rank
    FROM all_views SEMI JOIN test_users USING (adventurer_id)
    GROUP BY adventurer_id
) JOIN trending_pool USING (pool_rank)
