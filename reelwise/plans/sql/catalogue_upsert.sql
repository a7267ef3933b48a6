-- The catalogue after each item's newest change.
-- uses: catalogue_items
WITH deciding AS (
    SELECT * FROM content_changes
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM catalogue_items ANTI JOIN deciding USING (content_id)
UNION ALL
SELECT content_id, studio, title, genre_id, if(isfinite(minutes), minutes, NULL), language_code,
       if(isfinite(duration_seconds), duration_seconds, NULL), change_id
FROM deciding
WHERE NOT is_removed
