-- Every appearance of a word or word pair in a clean title.
-- uses: content_metadata_clean
SELECT content_id,
       unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
FROM (
    SELECT content_id, regexp_extract_all(lower(title), '[\p{L}\p{N}_]+') AS words
    FROM content_metadata_clean
)
