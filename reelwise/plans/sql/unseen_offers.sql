-- The recommenders' rows for test users, without items that the user saw in the train split.
-- uses: model_lists, test_users
SELECT adventurer_id, content_id, model, rec_rank AS model_rank
FROM model_lists
SEMI JOIN test_users USING (adventurer_id)
ANTI JOIN train_views USING (adventurer_id, content_id)
