-- The first two never-viewed recommendations of each current subscriber.
-- uses: current_subscriptions, cf_recs_never_viewed
SELECT publisher_id, adventurer_id, a.content_id AS rec1, b.content_id AS rec2
FROM current_subscriptions
JOIN (FROM cf_recs_never_viewed WHERE rec_rank = 1) a USING (adventurer_id)
JOIN (FROM cf_recs_never_viewed WHERE rec_rank = 2) b USING (adventurer_id)
