-- The votes behind each collaborative recommendation, strongest first.
-- uses: cf_recommender_job, cf_votes
SELECT adventurer_id, rec_rank, content_id,
       row_number() OVER (
           PARTITION BY adventurer_id, content_id
           ORDER BY round(contribution, 9) DESC, source_content_id
       )::INT AS source_rank,
       source_content_id, strength, similarity, contribution
FROM cf_recommender_job JOIN cf_votes USING (adventurer_id, content_id)
