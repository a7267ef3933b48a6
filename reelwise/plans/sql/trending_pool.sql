-- The 5000 items with the highest trending scores.
-- uses: trending_scores
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, content_id)::INT AS pool_rank,
       content_id, score
FROM trending_scores
QUALIFY pool_rank <= 5000
