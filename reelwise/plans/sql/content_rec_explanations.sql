-- Each content recommendation's score by kind of feature, and its closest source.
-- uses: content_recommender_job, content_votes, unit_item_features
SELECT adventurer_id, rec_rank, lists.content_id, score,
       count(DISTINCT source_id) AS sources,
       sum(if(a.block = 'title', a.unit * b.unit, 0)) AS title_score,
       sum(if(a.block IN ('title', 'numeric'), 0, a.unit * b.unit)) AS category_score,
       sum(if(a.block = 'numeric', a.unit * b.unit, 0)) AS length_score,
       first(source_id ORDER BY round(similarity, 9) DESC, source_id) AS best_source_id
FROM content_recommender_job lists
JOIN content_votes USING (adventurer_id, content_id)
JOIN unit_item_features a ON a.content_id = lists.content_id
JOIN unit_item_features b
    ON b.content_id = source_id AND b.block = a.block AND b.feature = a.feature
GROUP BY ALL
