-- The three scaled features in which each persona is furthest from the average.
-- uses: feature_values, persona_labels
SELECT cluster,
       row_number() OVER (
           PARTITION BY cluster ORDER BY round(abs(scaled_mean), 9) DESC, feature
       )::INT AS feature_rank,
       feature, scaled_mean, if(scaled_mean < 0, 'low', 'high') AS direction
FROM (
    SELECT cluster, feature, avg(scaled) AS scaled_mean
    FROM feature_values JOIN persona_labels USING (adventurer_id)
    GROUP BY ALL
)
QUALIFY feature_rank <= 3
