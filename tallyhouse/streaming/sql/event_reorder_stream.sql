WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY topic, entity_key, sequence_number ORDER BY received_at, event_id) = 1
              AS original
    FROM {{distinct_service}} WHERE sequence_number >= 1
), timed AS (
    SELECT *, CASE WHEN count(*) FILTER (original) OVER w = sequence_number
                   THEN max(received_at) FILTER (original) OVER w END AS ready
    FROM arrivals WINDOW w AS (PARTITION BY topic, entity_key ORDER BY sequence_number)
)
SELECT event_id, topic, entity_key, sequence_number,
       CASE WHEN NOT original THEN 'duplicate' WHEN ready <= received_at + INTERVAL 5 MINUTE THEN 'delivered'
            ELSE 'dead_letter' END AS outcome,
       if(outcome = 'delivered', ready, NULL) AS released_at
FROM timed
