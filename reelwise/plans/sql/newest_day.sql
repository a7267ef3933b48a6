-- The greatest day in the views and subscriptions.
-- uses: all_views
SELECT max(event_day_index)
FROM (SELECT event_day_index FROM all_views UNION ALL SELECT event_day_index FROM subscriptions)
