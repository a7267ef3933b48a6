-- Users per persona, tenth of completion and doubling of seconds watched.
-- uses: persona_features, persona_labels
SELECT cluster,
       len([n FOR n IN range(1, 10) IF round(watch_ratio_mean, 9) >= n / 10])::INT
           AS completion_bin,
       len([n FOR n IN range(0, 100) IF round(seconds_viewed_total, 9) >= pow(2, n)])::INT
           AS seconds_bin,
       count(*) AS users
FROM persona_features JOIN persona_labels USING (adventurer_id)
GROUP BY 1, 2, 3
