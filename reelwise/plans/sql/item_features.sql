-- Every non-zero entry of each item's feature vector.
-- uses: content_metadata_clean, title_tfidf, length_scales
SELECT content_id, 'title' AS block, term AS feature, weight FROM title_tfidf
UNION ALL
SELECT content_id, block, feature, 1
FROM (
    UNPIVOT content_metadata_clean ON studio, genre_id, language_code INTO NAME block VALUE feature
)
UNION ALL
SELECT content_id, 'numeric', feature, amount / scale
FROM (UNPIVOT content_metadata_clean ON minutes, duration_seconds INTO NAME feature VALUE amount)
JOIN length_scales USING (feature)
WHERE amount <> 0
