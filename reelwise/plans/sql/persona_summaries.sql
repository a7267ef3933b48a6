-- Each persona's size and share, and the mean and median of every feature.
-- uses: feature_values, persona_labels
SELECT cluster, feature, count(*) AS cluster_size,
       count(*) / (SELECT count(*) FROM persona_labels) AS user_share,
       avg(amount) AS mean_value, median(amount) AS median_value
FROM feature_values JOIN persona_labels USING (adventurer_id)
GROUP BY cluster, feature
