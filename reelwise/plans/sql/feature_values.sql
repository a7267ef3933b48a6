-- The user features in long form, each unscaled and scaled.
-- uses: persona_features
SELECT adventurer_id, feature, amount,
       if(min(x) OVER same = max(x) OVER same, 0, (x - avg(x) OVER same) / stddev_pop(x) OVER same)
           AS scaled
FROM (
    SELECT *, if(feature = 'watch_ratio_mean', amount, ln(1 + greatest(amount, 0))) AS x
    FROM (
        UNPIVOT persona_features ON COLUMNS(* EXCLUDE (adventurer_id))
        INTO NAME feature VALUE amount
    )
)
WINDOW same AS (PARTITION BY feature)
