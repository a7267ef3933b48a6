-- The feature vectors of added items, by what was fitted on the catalogue.
-- uses: current_item_features
SELECT * FROM current_item_features ANTI JOIN content_metadata USING (content_id)
