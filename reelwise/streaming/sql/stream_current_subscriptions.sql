-- After the last event, the table equals the batch result.
-- uses: current_subscriptions
SELECT * FROM current_subscriptions
