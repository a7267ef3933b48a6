-- Each view's last good report, with watch ratio and day index.
WITH reports AS (
    SELECT * FROM view_feed
    WHERE view_id IS NOT NULL AND adventurer_id IS NOT NULL AND content_id IS NOT NULL
      AND isfinite(seconds_viewed) AND seconds_viewed >= 0
      AND viewed_at BETWEEN TIMESTAMP '2024-01-01' AND received_at
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY report_id DESC) = 1
), durations AS (
    SELECT content_id, max(duration_seconds) AS duration
    FROM content_metadata
    WHERE isfinite(duration_seconds) AND duration_seconds > 0
    GROUP BY ALL
)
SELECT view_id, adventurer_id, content_id, publisher_id, playlist_id, seconds_viewed,
       CASE WHEN duration IS NOT NULL THEN least(seconds_viewed / duration, 1) END AS watch_ratio,
       (viewed_at::DATE - DATE '2024-01-01')::INT AS event_day_index
FROM reports LEFT JOIN durations USING (content_id)
