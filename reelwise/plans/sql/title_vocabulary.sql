-- The 20000 most frequent terms found in at least two titles.
-- uses: title_terms, content_metadata_clean
SELECT term, count(DISTINCT content_id) AS item_count, count(*) AS occurrences,
       ln((1 + (SELECT count(*) FROM content_metadata_clean)) / (1 + item_count)) + 1 AS idf
FROM title_terms
GROUP BY term
HAVING item_count >= 2
ORDER BY occurrences DESC, term
LIMIT 20000
