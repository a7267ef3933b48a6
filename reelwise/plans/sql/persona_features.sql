-- Every user's 13 engagement features.
-- uses: all_views, newest_day
WITH v AS (
    SELECT adventurer_id, count(*) AS total,
           sum(seconds_viewed) FILTER (isfinite(seconds_viewed)) AS watched,
           avg(watch_ratio) FILTER (isfinite(watch_ratio)) AS ratio,
           count(DISTINCT event_day_index) AS active,
           count(DISTINCT publisher_id) AS publishers,
           count(DISTINCT playlist_id) AS playlists,
           max(event_day_index) AS last_day
    FROM all_views WHERE adventurer_id IS NOT NULL GROUP BY ALL
), s AS (
    SELECT adventurer_id, count(*) AS total, count(DISTINCT publisher_id) AS publishers,
           max(event_day_index) AS last_day
    FROM subscriptions WHERE adventurer_id IS NOT NULL GROUP BY ALL
), o AS (
    SELECT adventurer_id, count(*) AS total, count(DISTINCT publisher_id) AS publishers,
           count(DISTINCT playlist_id) AS playlists
    FROM app_opens WHERE adventurer_id IS NOT NULL GROUP BY ALL
)
SELECT adventurer_id,
       coalesce(v.total, 0)::DOUBLE AS views_total,
       coalesce(v.watched, 0) AS seconds_viewed_total,
       coalesce(v.ratio, 0) AS watch_ratio_mean,
       coalesce(v.active, 0)::DOUBLE AS active_days_views,
       coalesce(v.publishers, 0)::DOUBLE AS unique_publishers_viewed,
       coalesce(v.playlists, 0)::DOUBLE AS unique_playlists_viewed,
       coalesce((FROM newest_day) - v.last_day, (FROM newest_day) + 1)::DOUBLE
           AS days_since_last_view,
       coalesce(s.total, 0)::DOUBLE AS subs_total,
       coalesce(s.publishers, 0)::DOUBLE AS unique_publishers_subbed,
       coalesce((FROM newest_day) - s.last_day, (FROM newest_day) + 1)::DOUBLE
           AS days_since_last_sub,
       coalesce(o.total, 0)::DOUBLE AS app_opens_total,
       coalesce(o.publishers, 0)::DOUBLE AS unique_publishers_opened,
       coalesce(o.playlists, 0)::DOUBLE AS unique_playlists_opened
FROM v FULL JOIN s USING (adventurer_id) FULL JOIN o USING (adventurer_id)
