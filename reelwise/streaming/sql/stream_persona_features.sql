-- After the last row of each log, the features equal the batch result.
-- uses: persona_features
SELECT * FROM persona_features
