-- Every user's 13 engagement features on the last active day of each 30-day period.
-- uses: all_views
WITH events AS (
    SELECT 'view' AS kind, * FROM all_views
    UNION ALL BY NAME SELECT 'sub' AS kind, * FROM subscriptions
    UNION ALL BY NAME SELECT 'open' AS kind, * FROM dated_app_opens
), period_ends AS (
    SELECT max(event_day_index) AS as_of_day
    FROM events WHERE kind <> 'open'
    GROUP BY floor(event_day_index / 30)
)
SELECT as_of_day, adventurer_id,
       (count(*) FILTER (kind = 'view'))::DOUBLE AS views_total,
       coalesce(sum(seconds_viewed) FILTER (isfinite(seconds_viewed)), 0) AS seconds_viewed_total,
       coalesce(avg(watch_ratio) FILTER (isfinite(watch_ratio)), 0) AS watch_ratio_mean,
       (count(DISTINCT event_day_index) FILTER (kind = 'view'))::DOUBLE AS active_days_views,
       (count(DISTINCT publisher_id) FILTER (kind = 'view'))::DOUBLE AS unique_publishers_viewed,
       (count(DISTINCT playlist_id) FILTER (kind = 'view'))::DOUBLE AS unique_playlists_viewed,
       as_of_day::DOUBLE - coalesce(max(event_day_index) FILTER (kind = 'view'), -1)
           AS days_since_last_view,
       (count(*) FILTER (kind = 'sub'))::DOUBLE AS subs_total,
       (count(DISTINCT publisher_id) FILTER (kind = 'sub'))::DOUBLE AS unique_publishers_subbed,
       as_of_day::DOUBLE - coalesce(max(event_day_index) FILTER (kind = 'sub'), -1)
           AS days_since_last_sub,
       (count(*) FILTER (kind = 'open'))::DOUBLE AS app_opens_total,
       (count(DISTINCT publisher_id) FILTER (kind = 'open'))::DOUBLE AS unique_publishers_opened,
       (count(DISTINCT playlist_id) FILTER (kind = 'open'))::DOUBLE AS unique_playlists_opened
FROM events JOIN period_ends ON event_day_index <= as_of_day
WHERE adventurer_id IS NOT NULL
GROUP BY as_of_day, adventurer_id
