-- The member nearest to each persona's centre.
-- uses: feature_values, persona_features, persona_labels
WITH gaps AS (
    SELECT cluster, adventurer_id, scaled - avg(scaled) OVER (PARTITION BY cluster, feature) AS gap
    FROM feature_values JOIN persona_labels USING (adventurer_id)
), distances AS (
    SELECT cluster, adventurer_id, sqrt(sum(gap * gap)) AS distance FROM gaps GROUP BY ALL
)
SELECT * FROM distances JOIN persona_features USING (adventurer_id)
QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY round(distance, 9), adventurer_id) = 1
