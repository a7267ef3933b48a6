-- Subscriptions, cancellations and idle subscribers in each persona.
-- uses: current_subscriptions, idle_subscribers, persona_labels
SELECT cluster, count(*) AS users,
       coalesce(sum(subs), 0)::BIGINT AS subs_total,
       coalesce(sum(cancels), 0)::BIGINT AS cancels_total,
       cancels_total / nullif(subs_total, 0) AS cancel_rate,
       count(*) FILTER (adventurer_id IN (SELECT adventurer_id FROM current_subscriptions))
           AS subscribers,
       count(*) FILTER (adventurer_id IN (SELECT adventurer_id FROM idle_subscribers)) AS idle_users
FROM persona_labels
LEFT JOIN (SELECT adventurer_id, count(*) AS subs FROM subscriptions GROUP BY ALL)
    USING (adventurer_id)
LEFT JOIN (SELECT adventurer_id, count(*) AS cancels FROM cancellations GROUP BY ALL)
    USING (adventurer_id)
GROUP BY cluster
