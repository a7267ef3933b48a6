-- Every user as warm, cold or train-only.
-- uses: all_views, interaction_strength, test_users
SELECT *, cohort = 'warm' AND has_history AS is_cf_warm
FROM (
    SELECT adventurer_id,
           CASE WHEN adventurer_id NOT IN (FROM test_users) THEN 'train_only'
                WHEN adventurer_id IN (SELECT adventurer_id FROM train_views) THEN 'warm'
                ELSE 'cold' END AS cohort,
           adventurer_id IN (SELECT adventurer_id FROM interaction_strength) AS has_history
    FROM (SELECT DISTINCT adventurer_id FROM all_views WHERE adventurer_id IS NOT NULL)
)
