-- The ten most trending items at the end of every day.
-- uses: all_qualified_views
WITH dated AS (
    SELECT content_id, event_day_index FROM all_qualified_views
    WHERE content_id IS NOT NULL AND event_day_index IS NOT NULL
), scores AS (
    SELECT as_of_day, content_id, sum(pow(0.5, (as_of_day - event_day_index) / 48)) AS score
    FROM (SELECT DISTINCT event_day_index AS as_of_day FROM dated)
    JOIN dated ON event_day_index <= as_of_day
    GROUP BY ALL
)
SELECT as_of_day,
       row_number() OVER (PARTITION BY as_of_day ORDER BY round(score, 9) DESC, content_id)::INT
           AS trend_rank,
       content_id, score
FROM scores
QUALIFY trend_rank <= 10
