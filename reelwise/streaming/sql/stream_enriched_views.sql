-- After the last report, the table equals the batch result.
-- uses: enrich_views_job
SELECT * FROM enrich_views_job
