WITH firsts AS (
    SELECT * FROM {{first_service_events}} WHERE topic = 'shipment'
)
SELECT coalesce(p.provider, 'unknown') AS carrier, date_trunc('month', p.event_time)::DATE AS month,
       count(*) AS parcels,
       count(d.event_time) / count(*) AS success_rate,
       count(d.event_time) FILTER (coalesce(f.event_time >= d.event_time, true)) / count(*) AS first_attempt_rate,
       avg((d.event_time <= p.due_at)::INT) AS on_time_rate,
       avg(epoch_us(d.event_time) - epoch_us(p.event_time)) / 3.6e9 AS avg_transit_hours
FROM firsts p LEFT JOIN firsts d ON d.entity_key = p.entity_key AND d.status = 'delivered'
LEFT JOIN firsts f ON f.entity_key = p.entity_key AND f.status = 'failed'
WHERE p.status = 'picked_up' GROUP BY ALL
