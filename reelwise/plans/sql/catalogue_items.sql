-- The least row of each catalogue id, with lengths that are not finite set to null.
SELECT * FROM (
    SELECT content_id, studio, title, genre_id,
           if(isfinite(minutes), minutes, NULL) AS minutes,
           language_code,
           if(isfinite(duration_seconds), duration_seconds, NULL) AS duration_seconds
    FROM content_metadata
)
QUALIFY row_number() OVER (
    PARTITION BY content_id
    ORDER BY studio NULLS LAST, title NULLS LAST, genre_id NULLS LAST, minutes NULLS LAST,
             language_code NULLS LAST, duration_seconds NULLS LAST
) = 1
