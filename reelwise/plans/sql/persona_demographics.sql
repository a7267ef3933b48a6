-- Each persona's median age and four most common regions.
-- uses: persona_labels
WITH people AS (
    SELECT * FROM persona_labels LEFT JOIN adventurers USING (adventurer_id)
), regions AS (
    SELECT cluster, home_region, count(*) AS residents,
           row_number() OVER (PARTITION BY cluster ORDER BY residents DESC, home_region) AS place
    FROM people
    WHERE home_region IS NOT NULL
    GROUP BY cluster, home_region
    QUALIFY place <= 4
), ages AS (
    SELECT cluster, count(*) AS users, count(age) AS users_with_age, median(age) AS median_age
    FROM people
    GROUP BY ALL
)
SELECT cluster, users, users_with_age, median_age,
       coalesce(list(home_region ORDER BY place) FILTER (place IS NOT NULL), []) AS top_regions,
       coalesce(sum(residents), 0) / users AS top_regions_share
FROM ages LEFT JOIN regions USING (cluster)
GROUP BY cluster, users, users_with_age, median_age
