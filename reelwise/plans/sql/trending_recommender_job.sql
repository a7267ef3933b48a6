-- Each test user's first ten pool items that they did not view in the train split.
-- uses: trending_offers
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY pool_rank)::INT AS rec_rank,
       content_id, score,
       coalesce(adventurer_id IN (SELECT adventurer_id FROM train_views), false) AS is_warm
FROM trending_offers ANTI JOIN train_views USING (adventurer_id, content_id)
QUALIFY rec_rank <= 10
