-- The feature vectors of the changed catalogue, by what was fitted before the changes.
-- uses: catalogue_upsert, title_vocabulary, item_features, length_scales
WITH items AS (
    SELECT content_id, coalesce(COLUMNS('studio|title|genre_id|language_code'), 'unknown'),
           minutes, duration_seconds
    FROM catalogue_upsert
), terms AS (
    SELECT content_id,
           unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (SELECT content_id, regexp_extract_all(lower(title), '[\p{L}\p{N}_]+') AS words FROM items)
), weights AS (
    SELECT content_id, term, sum(idf) AS raw
    FROM terms JOIN title_vocabulary USING (term)
    GROUP BY ALL
), lengths AS (
    SELECT content_id, 'minutes' AS feature, minutes AS amount FROM items
    UNION ALL SELECT content_id, 'duration_seconds', duration_seconds FROM items
)
SELECT content_id, 'title' AS block, term AS feature,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY content_id)) AS weight
FROM weights
UNION ALL
SELECT content_id, block, feature, 1
FROM (UNPIVOT items ON studio, genre_id, language_code INTO NAME block VALUE feature)
SEMI JOIN item_features USING (block, feature)
UNION ALL
SELECT content_id, 'numeric', feature, coalesce(amount, middle) / coalesce(scale, 1)
FROM lengths LEFT JOIN length_scales USING (feature)
WHERE coalesce(amount, middle) <> 0
