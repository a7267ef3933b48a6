-- The metrics of the trending lists for five half-lives.
-- uses: qualified_views, relevant_items, judged_users
WITH grid AS (
    SELECT unnest([6, 12, 24, 48, 96]) AS half_life_days
), pools AS (
    SELECT half_life_days, content_id,
           coalesce(sum(pow(0.5, (today - event_day_index) / half_life_days)), 0) AS score,
           row_number() OVER (PARTITION BY half_life_days ORDER BY round(score, 9) DESC, content_id)
               AS pool_rank
    FROM (
        SELECT *, max(event_day_index) OVER () AS today,
               unnest([6, 12, 24, 48, 96]) AS half_life_days
        FROM qualified_views
    )
    WHERE content_id IS NOT NULL
    GROUP BY 1, 2
    QUALIFY pool_rank <= 5000
), offers AS (
    SELECT adventurer_id, unnest(generate_series(1, count(DISTINCT content_id) + 10)) AS pool_rank
    FROM train_views
    GROUP BY adventurer_id
), lists AS (
    SELECT *,
           row_number() OVER (PARTITION BY half_life_days, adventurer_id ORDER BY pool_rank)
               AS rec_rank
    FROM offers JOIN pools USING (pool_rank) ANTI JOIN train_views USING (adventurer_id, content_id)
    QUALIFY rec_rank <= 10
), hits AS (
    SELECT *,
           row_number() OVER (PARTITION BY half_life_days, adventurer_id ORDER BY rec_rank)
               AS so_far
    FROM lists
    SEMI JOIN relevant_items USING (adventurer_id, content_id)
    JOIN judged_users USING (adventurer_id)
    WHERE history_items > 0
)
SELECT half_life_days, users,
       count(DISTINCT adventurer_id) / nullif(users, 0) AS hit_rate,
       count(rec_rank) / 10 / nullif(users, 0) AS precision_at_10,
       coalesce(sum(1 / relevant), 0) / nullif(users, 0) AS recall_at_10,
       coalesce(sum(so_far / rec_rank / least(relevant, 10)), 0) / nullif(users, 0) AS map_at_10,
       coalesce(sum(1 / log2(rec_rank + 1) / ideal), 0) / nullif(users, 0) AS ndcg_at_10
FROM (SELECT *, (SELECT count(*) FROM judged_users WHERE history_items > 0) AS users FROM grid)
LEFT JOIN hits USING (half_life_days)
GROUP BY 1, 2
