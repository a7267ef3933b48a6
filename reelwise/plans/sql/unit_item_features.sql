-- The item feature vectors brought to unit length.
-- uses: item_features
SELECT content_id, block, feature,
       weight / sqrt(sum(weight * weight) OVER (PARTITION BY content_id)) AS unit
FROM item_features
