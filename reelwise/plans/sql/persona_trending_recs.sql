-- Each user's first ten unseen items of their persona's trending pool.
-- uses: all_views, all_qualified_views, persona_labels
WITH views AS (
    SELECT *, max(event_day_index) OVER () AS today
    FROM all_qualified_views JOIN persona_labels USING (adventurer_id)
    WHERE content_id IS NOT NULL
), pools AS (
    SELECT cluster, content_id,
           coalesce(sum(pow(0.5, (today - event_day_index) / 48)), 0) AS score,
           row_number() OVER (PARTITION BY cluster ORDER BY round(score, 9) DESC, content_id)
               AS pool_rank
    FROM views
    GROUP BY cluster, content_id
    QUALIFY pool_rank <= 5000
), offers AS (
    SELECT adventurer_id, cluster,
           unnest(generate_series(1, count(DISTINCT content_id) + 10)) AS pool_rank
    FROM persona_labels LEFT JOIN all_views USING (adventurer_id)
    GROUP BY adventurer_id, cluster
)
SELECT adventurer_id,
       row_number() OVER (PARTITION BY adventurer_id ORDER BY pool_rank)::INT AS rec_rank,
       content_id, score, cluster
FROM offers
JOIN pools USING (cluster, pool_rank)
ANTI JOIN all_views USING (adventurer_id, content_id)
QUALIFY rec_rank <= 10
