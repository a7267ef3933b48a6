-- Size, day range and sparsity of the qualified user-by-item matrix.
-- uses: qualified_views, interaction_strength
WITH log AS (
    SELECT count(*) AS qualified_rows,
           count(DISTINCT adventurer_id) AS users,
           count(DISTINCT content_id) AS items,
           min(event_day_index) AS first_day,
           max(event_day_index) AS last_day
    FROM qualified_views
), matrix AS (
    SELECT count(DISTINCT adventurer_id) AS matrix_users,
           count(DISTINCT content_id) AS matrix_items,
           count(*) AS pairs,
           if(pairs = 0, 0, pairs / (matrix_users * matrix_items)) AS density,
           1 - density AS sparsity
    FROM interaction_strength
)
SELECT * FROM log POSITIONAL JOIN matrix
