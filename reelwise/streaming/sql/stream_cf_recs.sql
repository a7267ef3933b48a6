-- The rescored lists of the users with a qualified streamed view.
-- uses: cf_rescore_job, qualified_test_views
SELECT * FROM cf_rescore_job
SEMI JOIN (FROM qualified_test_views WHERE content_id IS NOT NULL) USING (adventurer_id)
