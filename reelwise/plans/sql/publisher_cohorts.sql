-- How many of each publisher's current subscribers collaborative filtering serves.
-- uses: current_subscriptions, interaction_strength, cf_recs_never_viewed
SELECT publisher_id, publisher_name,
       count(adventurer_id) AS subscribers,
       count(*) FILTER (adventurer_id IN (SELECT adventurer_id FROM interaction_strength))
           AS with_history,
       count(*) FILTER (
           adventurer_id IN (SELECT adventurer_id FROM cf_recs_never_viewed WHERE rec_rank = 2)
       ) AS with_two_recs,
       count(*) FILTER (
           adventurer_id IN (SELECT adventurer_id FROM cf_recs_never_viewed WHERE rec_rank = 2)
       ) / nullif(subscribers, 0) AS served_share
FROM publishers LEFT JOIN current_subscriptions USING (publisher_id)
GROUP BY publisher_id, publisher_name
