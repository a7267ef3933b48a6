-- How well known and how concentrated each recommender's picks for test users are.
-- uses: model_lists, test_users, interaction_strength
WITH picks AS (
    SELECT model,
           (SELECT count(*) FROM interaction_strength s WHERE s.content_id = lists.content_id)
               AS audience,
           count(*) OVER (PARTITION BY model, content_id) / count(*) OVER (PARTITION BY model)
               AS item_share
    FROM model_lists lists SEMI JOIN test_users USING (adventurer_id)
)
SELECT model, avg(audience) AS mean_audience, avg((audience = 0)::INT) AS unwatched_share,
       max(item_share) AS top_item_share, 1 / avg(item_share) AS effective_items
FROM picks
GROUP BY ALL
