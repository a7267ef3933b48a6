-- Every item that a user's history votes for and does not hold, with its score.
-- uses: cf_votes, interaction_strength
SELECT adventurer_id, content_id, sum(contribution) AS score
FROM cf_votes ANTI JOIN interaction_strength USING (adventurer_id, content_id)
GROUP BY ALL
