-- Each title's vocabulary terms, weighted and brought to unit length.
-- uses: title_terms, title_vocabulary
SELECT content_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY content_id)) AS weight
FROM (
    SELECT content_id, term, sum(idf) AS raw
    FROM title_terms JOIN title_vocabulary USING (term)
    GROUP BY ALL
)
