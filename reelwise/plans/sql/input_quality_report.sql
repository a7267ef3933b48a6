-- Counts of the defects in the job inputs.
WITH views AS (
    SELECT 'train_views' AS table_name, * FROM train_views
    UNION ALL SELECT 'test_views', * FROM test_views
), view_counts AS (
    SELECT names.table_name,
           count(v.table_name) AS "rows",
           count(v.table_name) - count(DISTINCT v) FILTER (v.table_name NOTNULL) AS repeated_rows,
           count(v.table_name) - count(adventurer_id) AS null_user,
           count(v.table_name) - count(event_day_index) AS null_day,
           count(v.table_name) - count(content_id) AS null_item,
           count(content_id) FILTER (content_id NOT IN (SELECT content_id FROM content_metadata))
               AS unknown_item,
           count(v.table_name) FILTER (watch_ratio IS NULL OR isnan(watch_ratio)) AS missing_ratio,
           count(*) FILTER (NOT isnan(watch_ratio) AND watch_ratio NOT BETWEEN 0 AND 1)
               AS ratio_out_of_range
    FROM (VALUES ('train_views'), ('test_views')) AS names(table_name)
    LEFT JOIN views v ON v.table_name = names.table_name
    GROUP BY ALL
), counts AS (
    SELECT * FROM view_counts
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name, count(*) AS "rows",
           count(*) - count(DISTINCT s) AS repeated_rows,
           count(*) - count(adventurer_id) AS null_user,
           count(*) - count(event_day_index) AS null_day
    FROM subscriptions s
    UNION ALL BY NAME
    SELECT 'app_opens' AS table_name, count(*) AS "rows",
           count(*) - count(adventurer_id) AS null_user
    FROM app_opens
    UNION ALL BY NAME
    SELECT 'content_metadata' AS table_name, count(*) AS "rows",
           count(*) - count(DISTINCT m) AS repeated_rows,
           (SELECT count(*) FROM (
               SELECT content_id FROM content_metadata c GROUP BY 1 HAVING count(DISTINCT c) > 1
           )) AS conflicting_ids
    FROM content_metadata m
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE found
