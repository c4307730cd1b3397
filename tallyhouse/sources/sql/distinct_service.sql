SELECT DISTINCT * FROM service_events
