-- Current subscribers with neither a subscription nor a view at that publisher for 60 days.
-- uses: current_subscriptions, all_views, newest_day
SELECT adventurer_id, publisher_id, subscribed_day, last_view_day,
       coalesce(opens, 0) AS app_open_count
FROM current_subscriptions
LEFT JOIN (
    SELECT adventurer_id, publisher_id, max(event_day_index) AS last_view_day
    FROM all_views
    GROUP BY ALL
) USING (adventurer_id, publisher_id)
LEFT JOIN (SELECT adventurer_id, publisher_id, count(*) AS opens FROM app_opens GROUP BY ALL)
    USING (adventurer_id, publisher_id)
WHERE subscribed_day <= (FROM newest_day) - 60
  AND (last_view_day IS NULL OR last_view_day <= (FROM newest_day) - 60)
