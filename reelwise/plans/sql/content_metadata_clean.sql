-- One row per item, with 'unknown' for missing text and medians for missing lengths.
-- uses: catalogue_items
SELECT content_id,
       coalesce(studio, 'unknown') AS studio,
       coalesce(title, 'unknown') AS title,
       coalesce(genre_id, 'unknown') AS genre_id,
       coalesce(minutes, median(minutes) OVER (), 0) AS minutes,
       coalesce(language_code, 'unknown') AS language_code,
       coalesce(duration_seconds, median(duration_seconds) OVER (), 0) AS duration_seconds
FROM catalogue_items
