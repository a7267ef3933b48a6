-- After the last view, the scores equal the batch result.
-- uses: trending_scores
SELECT * FROM trending_scores
