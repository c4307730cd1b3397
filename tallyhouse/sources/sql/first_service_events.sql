-- The first event of each entity and status.
SELECT * FROM service_events
QUALIFY row_number() OVER (PARTITION BY topic, entity_key, status ORDER BY event_time, event_id) = 1
