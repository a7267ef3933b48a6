-- The trending scores of both splits together, beside those of the train split.
-- uses: all_qualified_views, trending_scores
WITH merged AS (
    SELECT content_id,
           coalesce(sum(pow(0.5, (today - event_day_index) / 48)), 0) AS score,
           count(*) AS qualified_view_count
    FROM (SELECT *, max(event_day_index) OVER () AS today FROM all_qualified_views)
    WHERE content_id IS NOT NULL
    GROUP BY ALL
)
SELECT merged.*, saved.score AS previous_score
FROM merged LEFT JOIN trending_scores saved USING (content_id)
