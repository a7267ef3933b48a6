-- Users with a relevant item: how many, the best possible gain, and the size of their history.
-- uses: relevant_items, interaction_strength
SELECT adventurer_id, relevant,
       list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(relevant, 10))])
           AS ideal,
       coalesce(liked, 0) AS history_items
FROM (SELECT adventurer_id, count(*) AS relevant FROM relevant_items GROUP BY ALL)
LEFT JOIN (SELECT adventurer_id, count(*) AS liked FROM interaction_strength GROUP BY ALL)
    USING (adventurer_id)
