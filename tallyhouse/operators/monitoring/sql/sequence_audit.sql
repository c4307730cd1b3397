WITH arrivals AS (
    SELECT *, max(sequence_number) OVER (PARTITION BY topic, entity_key ORDER BY received_at, event_id) AS seen
    FROM service_events WHERE sequence_number >= 1
)
SELECT topic, entity_key, max(sequence_number) AS highest, highest - count(DISTINCT sequence_number) AS missing,
       count(*) - count(DISTINCT event_id) AS redelivered,
       count(DISTINCT event_id) - count(DISTINCT sequence_number) AS republished,
       count(DISTINCT event_id) FILTER (sequence_number < seen) AS out_of_order
FROM arrivals GROUP BY topic, entity_key HAVING greatest(missing, redelivered, republished, out_of_order) > 0
