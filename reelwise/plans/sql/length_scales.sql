-- The median and the scale of each length column of the clean catalogue.
-- uses: content_metadata_clean
SELECT feature, median(amount) AS middle,
       if(min(amount) = max(amount), 1, stddev_pop(amount)) AS scale
FROM (UNPIVOT content_metadata_clean ON minutes, duration_seconds INTO NAME feature VALUE amount)
GROUP BY ALL
