-- How far each two recommenders agree on the users whom both serve.
-- uses: model_lists
WITH lists AS (
    SELECT model, adventurer_id, list(content_id ORDER BY rec_rank) AS picks
    FROM model_lists
    GROUP BY ALL
), compared AS (
    SELECT a.model AS model_a, b.model AS model_b,
           len(list_intersect(a.picks, b.picks)) AS shared,
           len(list_distinct(a.picks || b.picks)) AS either,
           a.picks[1] = b.picks[1] AS same_first
    FROM lists a JOIN lists b USING (adventurer_id)
)
SELECT model_a, model_b, count(shared) AS users, avg(shared) AS mean_shared,
       avg(shared / either) AS mean_jaccard, avg(same_first::INT) AS same_first_share
FROM (VALUES ('cf', 'content'), ('cf', 'trending'), ('content', 'trending')) pairs(model_a, model_b)
LEFT JOIN compared USING (model_a, model_b)
GROUP BY ALL
