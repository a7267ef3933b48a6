-- The collaborative lists without anything the user viewed in either split.
-- uses: cf_recommender_job, all_views
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY lists.rec_rank)::INT AS rec_rank,
       content_id, score, lists.rec_rank AS original_rank
FROM cf_recommender_job lists ANTI JOIN all_views USING (adventurer_id, content_id)
