-- How often, how widely and how recently each user cancelled.
-- uses: all_views
WITH events AS (
    SELECT 'view' AS kind, adventurer_id, event_day_index FROM all_views
    UNION ALL BY NAME SELECT 'open' AS kind, adventurer_id FROM app_opens
    UNION ALL BY NAME SELECT 'sub' AS kind, * FROM subscriptions
    UNION ALL BY NAME SELECT 'cancel' AS kind, * FROM cancellations
)
SELECT adventurer_id,
       (count(*) FILTER (kind = 'sub'))::DOUBLE AS subs_total,
       (count(*) FILTER (kind = 'cancel'))::DOUBLE AS cancels_total,
       (count(DISTINCT publisher_id) FILTER (kind = 'cancel'))::DOUBLE
           AS unique_publishers_cancelled,
       cancels_total / nullif(subs_total, 0) AS cancel_rate,
       coalesce(today - max(event_day_index) FILTER (kind = 'cancel'), today + 1)::DOUBLE
           AS days_since_last_cancel
FROM (SELECT *, max(event_day_index) OVER () AS today FROM events)
WHERE adventurer_id IS NOT NULL
GROUP BY adventurer_id, today
