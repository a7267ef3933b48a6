-- The lists of the three recommenders in one table.
-- uses: cf_recommender_job, content_recommender_job, trending_recommender_job
SELECT 'cf' AS model, adventurer_id, rec_rank, content_id FROM cf_recommender_job
UNION ALL SELECT 'content', adventurer_id, rec_rank, content_id FROM content_recommender_job
UNION ALL SELECT 'trending', adventurer_id, rec_rank, content_id FROM trending_recommender_job
