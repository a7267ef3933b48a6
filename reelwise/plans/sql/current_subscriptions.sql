-- User and publisher pairs whose last subscription is later than all their cancellations.
SELECT * FROM (
    SELECT adventurer_id, publisher_id, max(event_day_index) AS subscribed_day
    FROM subscriptions
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
) s
WHERE NOT EXISTS (
    SELECT 1 FROM cancellations c
    WHERE c.adventurer_id = s.adventurer_id AND c.publisher_id = s.publisher_id
      AND c.event_day_index >= s.subscribed_day
)
