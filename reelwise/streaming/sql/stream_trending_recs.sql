-- Each streamed user's first ten pool items that they viewed in neither split.
-- uses: trending_offers, all_views
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY pool_rank)::INT AS rec_rank,
       content_id, score
FROM trending_offers ANTI JOIN all_views USING (adventurer_id, content_id)
QUALIFY rec_rank <= 10
