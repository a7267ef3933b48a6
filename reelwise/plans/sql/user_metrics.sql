-- The five ranking metrics of each recommender for each judged user.
-- uses: model_lists, relevant_items, judged_users
WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY model, adventurer_id ORDER BY rec_rank) AS so_far
    FROM model_lists SEMI JOIN relevant_items USING (adventurer_id, content_id)
)
SELECT model, adventurer_id, history_items,
       least(count(rec_rank), 1) AS hit_rate,
       count(rec_rank) / 10 AS precision_at_10,
       count(rec_rank) / relevant AS recall_at_10,
       coalesce(sum(so_far / rec_rank), 0) / least(relevant, 10) AS map_at_10,
       coalesce(sum(1 / log2(rec_rank + 1)), 0) / ideal AS ndcg_at_10
FROM (SELECT *, unnest(['cf', 'content', 'trending']) AS model FROM judged_users)
LEFT JOIN hits USING (model, adventurer_id)
GROUP BY model, adventurer_id, history_items, relevant, ideal
