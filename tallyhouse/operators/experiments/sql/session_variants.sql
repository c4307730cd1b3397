SELECT session_id, experiment, first(variant ORDER BY event_time, event_id) AS variant,
       min(event_time)::DATE AS first_day, max(event_time)::DATE AS last_day
FROM storefront_events
WHERE event_type = 'exposure' AND session_id IS NOT NULL AND experiment IS NOT NULL AND variant IS NOT NULL
GROUP BY session_id, experiment
