-- The user features, compressed and standardised.
-- uses: feature_values
PIVOT feature_values
ON feature IN (
    'views_total', 'seconds_viewed_total', 'watch_ratio_mean', 'active_days_views',
    'unique_publishers_viewed', 'unique_playlists_viewed', 'days_since_last_view', 'subs_total',
    'unique_publishers_subbed', 'days_since_last_sub', 'app_opens_total',
    'unique_publishers_opened', 'unique_playlists_opened'
)
USING first(scaled)
GROUP BY adventurer_id
