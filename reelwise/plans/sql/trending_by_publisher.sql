-- The ten most trending items at each publisher.
-- uses: qualified_views
WITH scores AS (
    SELECT publisher_id, content_id,
           coalesce(sum(pow(0.5, (today - event_day_index) / 48)), 0) AS score,
           count(*) AS qualified_view_count
    FROM (SELECT *, max(event_day_index) OVER () AS today FROM qualified_views)
    WHERE publisher_id IS NOT NULL AND content_id IS NOT NULL
    GROUP BY ALL
)
SELECT publisher_id,
       row_number() OVER (PARTITION BY publisher_id ORDER BY round(score, 9) DESC, content_id)::INT
           AS trend_rank,
       content_id, score, qualified_view_count
FROM scores
QUALIFY trend_rank <= 10
