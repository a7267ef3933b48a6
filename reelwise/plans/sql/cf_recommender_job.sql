-- Each user's ten best collaborative candidates.
-- uses: cf_candidates, test_users
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY round(score, 9) DESC, content_id)::INT
           AS rec_rank,
       content_id, score, adventurer_id IN (FROM test_users) AS is_warm
FROM cf_candidates
QUALIFY rec_rank <= 10
