WITH tickets AS (
    SELECT min(event_time) FILTER (status = 'opened') AS opened,
           first(method ORDER BY event_time, event_id) FILTER (status = 'opened') AS way,
           (min(epoch_us(event_time)) FILTER (status = 'replied') - epoch_us(opened)) / 6e7 AS minutes,
           (min(epoch_us(event_time)) FILTER (status = 'resolved') - epoch_us(opened)) / 3.6e9 AS hours,
           count(*) FILTER (status = 'replied') AS replies,
           last(quantity ORDER BY event_time, event_id) FILTER (status = 'rated' AND quantity IS NOT NULL) AS score
    FROM {{distinct_service}} WHERE topic = 'ticket' GROUP BY entity_key
)
SELECT date_trunc('month', opened)::DATE AS month, coalesce(way, 'unknown') AS channel, count(*) AS tickets,
       avg(minutes) AS avg_response_minutes, avg(hours) AS avg_resolution_hours,
       count(*) FILTER (minutes < 2) / count(*) AS fast_response_rate,
       count(*) FILTER (hours < 24) / count(*) AS fast_resolution_rate,
       avg((replies <= 1)::INT) FILTER (hours IS NOT NULL) AS first_contact_rate, avg((score >= 4)::INT) AS satisfaction
FROM tickets WHERE opened IS NOT NULL GROUP BY ALL
