-- Each day's views, and the rows, users and items among the qualified ones.
SELECT event_day_index, count(*) AS view_rows,
       count(*) FILTER (qualifies) AS qualified_rows,
       count(DISTINCT adventurer_id) FILTER (qualifies) AS qualified_users,
       count(DISTINCT content_id) FILTER (qualifies) AS qualified_items
FROM (SELECT *, watch_ratio >= 0.6 AND NOT isnan(watch_ratio) AS qualifies FROM train_views)
WHERE event_day_index IS NOT NULL
GROUP BY ALL
